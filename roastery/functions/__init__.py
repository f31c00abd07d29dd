"""Column expressions shared by the models: money, text, keys and dates."""

from roastery.functions.dates import day_number, to_ntz, week_start
from roastery.functions.keys import surrogate_key
from roastery.functions.money import MONEY, cents_to_dollars, money
from roastery.functions.text import title_case

__all__ = [
    "MONEY",
    "cents_to_dollars",
    "day_number",
    "money",
    "surrogate_key",
    "title_case",
    "to_ntz",
    "week_start",
]
