"""Lexicon and clause matcher for the abuse grammar."""

import re
from collections.abc import Collection, Iterator

import ahocorasick

from tillscope.llm.abuse_grammar import Symbol, Transducer

# Common English insults. Non-English and corpus-specific insults are learned from labelled data.
INSULTS = (
    "asshole bastard bitch clown coward creep cretin degenerate disgusting dumb dumbass fool freak halfwit idiot "
    "idiotic idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid trash ugly vermin "
    "worthless"
).split()

# Cue words for each symbol, in English, German, French and Spanish.
CUE_WORDS = {
    Symbol.PAUSE: ", :",
    Symbol.CONTRAST: "but aber sondern mais pero sino",
    Symbol.SPEAKER: "i we i've we've ich wir je j'ai nous yo",
    Symbol.TARGET: "you your you're yourself yourselves du dich dir euch tu toi vous tú eres usted",
    Symbol.NEGATION: (
        "not no never nobody neither nor isn't aren't wasn't weren't ain't don't doesn't didn't won't wouldn't "
        "shouldn't nicht kein keine niemals pas jamais nunca"
    ),
    Symbol.REPORT: (
        "said says wrote writes told called calls claimed claims shouted quoted reported alleged sagte schrieb nannte "
        "dit écrit dijo escribió llamó"
    ),
    Symbol.INTENT: "will i'll we'll gonna going should must deserve deserves hope werde werden vais allons voy vamos",
    Symbol.VIOLENCE: "kill murder hurt stab shoot strangle punch torture töte erschieße tuer frapper matar golpear",
    Symbol.HARM: "die suffer bleed killed shot hanged beaten sterben mourir crever morir",
}
CUES = {word: symbol for symbol, words in CUE_WORDS.items() for word in words.split()}

# A term is either a whole word or a prefix of this length plus "*", which matches any longer word with that prefix.
STEM_LETTERS = 5
# Placeholder term used to score all threats.
THREAT_TERM = "<threat>"

WORD = re.compile(r"\w+(?:'\w+)*|[,:]")
_CLAUSE_DELIMITERS = ".!?;\n"
_REST_OF_CLAUSE = re.compile(f"[^{_CLAUSE_DELIMITERS}]*")


def normalise_text(text: str) -> str:
    """Lowercase ``text`` and convert curly apostrophes to ASCII, as the grammar expects."""
    return text.lower().replace("’", "'")


def get_matching_terms(word: str) -> tuple[str, ...]:
    """Return the terms matching ``word``: the word itself and, if it is long enough, its wildcard prefix."""
    return (word, word[:STEM_LETTERS] + "*") if len(word) > STEM_LETTERS else (word,)


class ClauseMatcher:
    """Matches the clauses of a text against a grammar, using the given insult lexicon.

    A clause can match only if it contains an insult, violence or harm term. An Aho-Corasick automaton finds
    these candidate clauses in one pass, so the other clauses are never tokenized.
    """

    def __init__(self, grammar: Transducer, insults: Collection[str]) -> None:
        self._grammar, self._insults = grammar, insults
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in [
            *insults,
            *(
                word
                for word, symbol in CUES.items()
                if symbol in (Symbol.VIOLENCE, Symbol.HARM)
            ),
        ]:
            self._triggers.add_word(term.removesuffix("*"))
        self._triggers.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[str, list[tuple[str, float]]]]:
        """Yield each matching clause, normalised, with the term and grammar weight of every match in it."""
        for clause in self._suspect_clauses(normalise_text(text)):
            tokens = WORD.findall(clause)
            insult_terms = [
                [term for term in get_matching_terms(token) if term in self._insults]
                for token in tokens
            ]
            symbols = [
                Symbol.INSULT if terms else CUES.get(token, Symbol.WORD)
                for token, terms in zip(tokens, insult_terms, strict=True)
            ]
            weighted_terms = [
                (term, weight)
                for position, match_type, weight in self._grammar.finds(symbols)
                for term in (
                    insult_terms[position]
                    if match_type == Symbol.ABUSE
                    else [THREAT_TERM]
                )
            ]
            if weighted_terms:
                yield clause.strip(), weighted_terms

    def _suspect_clauses(self, text: str) -> Iterator[str]:
        clause_end = 0
        for match_end, length in self._triggers.iter(text):
            match_start = match_end + 1 - length
            if (
                match_start >= clause_end
                and not text[match_start - 1 : match_start].isalnum()
            ):
                clause_start = (
                    max(
                        text.rfind(delimiter, clause_end, match_start)
                        for delimiter in _CLAUSE_DELIMITERS
                    )
                    + 1
                )
                clause_end = _REST_OF_CLAUSE.match(text, match_end).end()
                yield text[clause_start:clause_end]
