"""Business rules shared by the analyses. Functions take them as overridable arguments."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class RuleThresholds:
    """Minimum support and confidence (both inclusive) for an association rule."""

    support: float
    confidence: float


# As-of date for account age and recency in the named queries.
REPORTING_DATE = date(2025, 1, 1)
# Models are trained on records before this date and evaluated on records on or after it.
TRAINING_CUTOFF = date(2024, 7, 1)

# Validation bounds for user records.
MIN_AGE = 18
MAX_AGE = 100
MIN_CREDIT_SCORE = 300

# High-value users rank in this top percent on each of income, credit score and registration recency.
TOP_PERCENT = 20
HISTOGRAM_BINS = 15
TOP_PROVINCES = 10

# An item is high-value when its price is strictly above this threshold.
HIGH_VALUE_PRICE_THRESHOLD = 5000

# Purchase statuses: fully refunded, partly refunded and not refunded.
REFUNDED = "已退款"
PARTLY_REFUNDED = "部分退款"
NOT_REFUNDED = "未退款"

# Sampling weights for synthetic labels, used when a source has no payment method or status.
PAYMENT_METHOD_WEIGHTS = {
    "cash": 1,
    "WeChat": 1,
    "Alipay": 1,
    "credit card": 1,
    "other": 1,
}
PURCHASE_STATUS_WEIGHTS = {REFUNDED: 1, PARTLY_REFUNDED: 1, NOT_REFUNDED: 8}
SEED = 42

# Pattern mining thresholds.
CATEGORY_RULES = RuleThresholds(support=0.02, confidence=0.5)
PAYMENT_RULES = RuleThresholds(support=0.01, confidence=0.6)
REFUND_RULES = RuleThresholds(support=0.005, confidence=0.4)
SAME_PURCHASE_RULES = RuleThresholds(support=0.005, confidence=0.4)
ITEMSET_SUPPORT = 0.02
SEQUENCE_SUPPORT = 0.005
SEQUENCE_MAX_ITEMS = 5

# Default mapping of main categories to leaf categories, used when no taxonomy table is provided.
TAXONOMY = {
    "电子产品": (
        "智能手机",
        "笔记本电脑",
        "平板电脑",
        "智能手表",
        "耳机",
        "音响",
        "相机",
        "摄像机",
        "游戏机",
    ),
    "服装": ("上衣", "裤子", "裙子", "内衣", "鞋子", "帽子", "手套", "围巾", "外套"),
    "食品": ("零食", "饮料", "调味品", "米面", "水产", "肉类", "蛋奶", "水果", "蔬菜"),
    "家居": ("家具", "床上用品", "厨具", "卫浴用品"),
    "办公": ("文具", "办公用品"),
    "运动户外": ("健身器材", "户外装备"),
    "玩具": ("玩具", "模型", "益智玩具"),
    "母婴": ("婴儿用品", "儿童课外读物"),
    "汽车用品": ("车载电子", "汽车装饰"),
}
ELECTRONICS = "电子产品"
# Fallback main category for anything missing from the taxonomy.
OTHER_CATEGORY = "其他"
