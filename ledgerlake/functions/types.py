"""Spark types used for money, rates and counts."""

MONEY = "decimal(18,2)"
RATE = "decimal(12,6)"
