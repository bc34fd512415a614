"""User validation job: cast valid records to their target types and quarantine invalid records."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillscope.analyses.quality import validate_users
from tillscope.sources.tables import write_parquet


@dataclass(frozen=True)
class UserValidation:
    """The job's two tables, each read back from the output directory of the same name."""

    accepted: DataFrame
    quarantine: DataFrame

    def verdicts(self) -> DataFrame:
        """Return every record from both tables with its parsed values, validation errors and ``accepted`` flag."""
        columns = [
            "id",
            "age",
            "income",
            "credit_score",
            "active",
            "registered",
            "problems",
            "accepted",
        ]
        valid_df = self.accepted.withColumns(
            {"problems": lit(""), "accepted": lit(True)}
        )
        return valid_df.select(*columns).unionByName(
            validate_users(self.quarantine).select(*columns)
        )


def run_user_validation(raw_df: DataFrame, output_dir: str) -> UserValidation:
    """Split raw user records into accepted and quarantine Parquet tables, overwriting existing output.

    In ``accepted``, the boolean ``active`` and the date ``registered`` replace their source string columns.
    ``quarantine`` keeps each raw record with its ``problems`` so it can be corrected and reprocessed.
    """
    validated_df = validate_users(raw_df)
    valid_df = validated_df.where("accepted").drop(
        "is_active", "registration_date", "problems", "accepted"
    )
    rejected_df = validated_df.where(~col("accepted")).drop(
        "active", "registered", "accepted"
    )
    return UserValidation(
        accepted=write_parquet(valid_df, posixpath.join(output_dir, "accepted")),
        quarantine=write_parquet(rejected_df, posixpath.join(output_dir, "quarantine")),
    )
