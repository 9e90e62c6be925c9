"""Rule tables as data: word lists that drive naming, charting and formatting.

Matching is by lower-case substring and the first rule that matches wins, unless
a function says otherwise. The values are product constants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical metric names and the substrings that map to them, in order.
SYNONYMS = [
    ("revenue", ["revenue", "income", "earnings"]),
    ("cost", ["cost", "expense", "spending"]),
    ("profit", ["profit", "margin"]),
    ("satisfaction", ["satisfaction", "rating", "score"]),
    ("customers", ["users", "customers", "clients"]),
    ("sales", ["sales", "orders"]),
    ("visits", ["visits", "views", "traffic"]),
]

# Column-name substring to aggregate, in order, for proposing metrics.
COLUMN_AGGREGATES = [
    ("revenue", "SUM"), ("cost", "SUM"), ("price", "AVG"), ("spend", "SUM"), ("count", "COUNT"),
    ("quantity", "SUM"), ("amount", "SUM"), ("sales", "SUM"), ("satisfaction", "AVG"), ("rating", "AVG"),
    ("score", "AVG"), ("customers", "COUNT"), ("users", "COUNT"), ("visits", "SUM"), ("conversion", "AVG"),
    ("time", "AVG"), ("duration", "AVG"),
]

# Words of a question that point at a metric category (category compared as stored).
QUESTION_WORDS = {
    "revenue": ["revenue", "sales", "income"],
    "performance": ["performance", "metrics", "kpi"],
    "customer": ["customer", "satisfaction", "nps"],
    "cost": ["cost", "expense", "spending"],
    "growth": ["growth", "increase", "trend"],
}

# Metric-name traits: a flag holds when a whole "_"-separated token equals a word.
NAME_TRAITS = {
    "time": ["time", "duration", "period", "frequency", "interval"],
    "financial": ["revenue", "cost", "price", "spend", "budget", "sales", "monetary"],
    "percentage_based": ["percentage", "ratio", "rate", "share", "proportion"],
    "count": ["count", "total", "number", "quantity", "sum"],
    "satisfaction": ["satisfaction", "rating", "score", "feedback", "review"],
    "performance": ["performance", "efficiency", "productivity", "output"],
    "growth": ["growth", "increase", "decrease", "change", "delta"],
    "customer": ["customer", "client", "user", "subscriber", "member"],
}

# Business categories of metric names, in order; no match is Other.
BUSINESS_CATEGORIES = [
    ("Performance", ["performance", "rating", "score", "efficiency", "productivity", "completed", "achievement",
                     "kpi", "success_rate"]),
    ("Financial", ["revenue", "cost", "salary", "spend", "budget", "profit", "margin", "price", "financial",
                   "monetary"]),
    ("Customer", ["customer", "satisfaction", "nps", "retention", "churn", "feedback", "complaint", "service_level"]),
    ("Employee", ["employee", "staff", "training", "turnover", "resignation", "satisfaction", "engagement",
                  "attendance"]),
    ("Operational", ["hours", "time", "duration", "workload", "capacity", "utilization", "availability", "uptime"]),
    ("Growth", ["growth", "increase", "trend", "expansion", "rate", "acceleration", "development"]),
    ("Quality", ["quality", "defect", "error", "accuracy", "precision", "compliance", "standard"]),
    ("Product", ["product", "unit", "sales", "inventory", "stock", "feature", "specification"]),
]

# Simple chart choice by name substrings, in order.
SIMPLE_CHART_NAMES = [
    ("bar", ["revenue", "cost", "salary", "spend", "budget", "count", "total", "number", "amount", "sales", "units",
             "visitors", "views"]),
    ("line", ["growth", "trend", "rate", "progress", "time", "duration", "period", "frequency", "score", "rating",
              "index", "level"]),
    ("pie", ["percentage", "ratio", "distribution", "share", "allocation", "composition", "breakdown",
             "utilization"]),
    ("scatter", ["correlation", "scatter", "relationship", "variance"]),
]

# Names averaged instead of added when merging sources.
BLEND_AVERAGE_WORDS = ["average", "avg", "rate", "ratio", "satisfaction", "score"]

# Date-column preference: exact names first, then preferred substrings; audit substrings last.
DATE_EXACT_NAMES = ["dateOfJoining", "date", "timestamp", "created_at", "createdAt", "hire_date"]
DATE_PREFERRED = ["created_at", "event_date", "transaction_date"]
DATE_AUDIT = ["updated_at", "modified_date", "deleted_at"]

# Fallback follow-up questions when none can be generated.
GENERAL_QUESTIONS = [
    "What are the key drivers behind these changes?",
    "How do these results compare with the same period last year?",
    "Which areas need attention next period?",
    "What actions could improve these metrics?",
    "Are there any unusual patterns worth investigating?",
]


def contains_any(text: Column, words: Sequence[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def first_match(text: Column, table: Sequence[tuple[str, Sequence[str]]], default) -> Column:
    """Label of the first entry whose words ``text`` contains, else ``default``."""
    expr = default if isinstance(default, Column) else F.lit(default)
    for label, words in reversed(list(table)):
        expr = F.when(contains_any(text, words), F.lit(label)).otherwise(expr)
    return expr


def token_flag(name: Column, words: Sequence[str]) -> Column:
    """Whether a whole ``_``-separated token of ``name`` equals one of ``words``."""
    tokens = F.split(name, "_")
    return F.arrays_overlap(tokens, F.array(*[F.lit(w) for w in words]))
