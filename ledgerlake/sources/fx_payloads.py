"""Rate-service responses landed as text: parse, flatten, quarantine.

Each body is parsed with Spark's JSON variant parser, which rejects
truncated or malformed text (NULL) instead of guessing, and the rates object
is read as a map of date to a map of currency to rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import RATE, normalize_label

RATES_TYPE = f"map<string, map<string, {RATE}>>"


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """payload_id, fetched_at, base, rates map and a quarantine reason (NULL if valid)."""
    v = F.try_parse_json("body")
    parsed = payloads.select("payload_id", "fetched_at", v.alias("_v"))
    rates = F.try_variant_get("_v", "$.rates", RATES_TYPE)
    no_date = lambda day: ~F.coalesce(day.rlike(r"^\d{4}-\d{2}-\d{2}$") & day.try_cast("date").isNotNull(), F.lit(False))
    reason = (F.when(F.col("_v").isNull(), "unparseable json")
              .when(rates.isNull(), "no rates object")
              .when(F.exists(F.map_keys(rates), no_date), "rates under something other than a date")
              .when(F.exists(F.map_values(rates), lambda quotes: quotes.isNull()), "no currencies under a date"))
    return parsed.select("payload_id", "fetched_at",
                         F.try_variant_get("_v", "$.base", "string").alias("base"),
                         rates.alias("rates"), reason.alias("reason"))


def flatten_fx_quotes(payloads: DataFrame) -> DataFrame:
    """One row per (payload, date, currency) of every parseable response."""
    p = parse_payloads(payloads).where(F.col("reason").isNull())
    by_date = p.select("payload_id", "fetched_at", "base",
                       F.explode("rates").alias("_date", "_quotes"))
    quotes = by_date.select("payload_id", "fetched_at", "base", "_date",
                            F.explode("_quotes").alias("quote_currency", "rate"))
    return quotes.select("payload_id", "fetched_at", "base", "quote_currency",
                         F.to_date("_date").alias("rate_date"), F.col("rate").cast(RATE))


def quarantined_payloads(payloads: DataFrame) -> DataFrame:
    """Responses that are not a rates response, with the reason."""
    return parse_payloads(payloads).where(F.col("reason").isNotNull()) \
        .select("payload_id", "fetched_at", "reason")


def latest_quotes(payloads: DataFrame, quote_currency: str = "USD", original: bool = False) -> DataFrame:
    """One quote per (base, date): the latest fetch wins, ties to the larger payload_id.

    With original, the earliest fetch and the smaller payload_id win instead.
    """
    q = flatten_fx_quotes(payloads).where(F.col("quote_currency") == quote_currency)
    q = q.select(normalize_label("base").alias("currency_code"), "rate_date", "fetched_at",
                 "payload_id", "rate")
    best = q.groupBy("currency_code", "rate_date").agg(
        (F.min if original else F.max)(F.struct("fetched_at", "payload_id", "rate")).alias("_b"))
    return best.select("rate_date", "currency_code",
                       F.col("_b.rate").alias("exchange_rate_to_usd"))


# SQL statements of the payload results (DuckDB JSON functions, over fx_payloads).

_VALID_PAYLOADS_SQL = """
SELECT * FROM fx_payloads
WHERE json_valid(body) AND json_type(body, '$.rates') = 'OBJECT'
"""

FX_FLATTEN_QUOTES_SQL = f"""
WITH ok AS ({_VALID_PAYLOADS_SQL}),
d AS (SELECT payload_id, fetched_at, body, unnest(json_keys(body, '$.rates')) AS k FROM ok),
c AS (SELECT payload_id, fetched_at, body, k, unnest(json_keys(body -> 'rates' -> k)) AS cur FROM d)
SELECT payload_id, fetched_at, body ->> 'base' AS base, cur AS quote_currency,
       CAST(k AS DATE) AS rate_date, CAST(body -> 'rates' -> k ->> cur AS DECIMAL(12,6)) AS rate
FROM c
"""

FX_RATES_INGEST_SQL = f"""
WITH q AS ({FX_FLATTEN_QUOTES_SQL}),
best AS (SELECT upper(trim(base)) AS currency_code, rate_date,
                first(rate ORDER BY fetched_at DESC, payload_id DESC) AS exchange_rate_to_usd
         FROM q WHERE quote_currency = 'USD' GROUP BY 1, 2),
days AS (SELECT b.currency_code, CAST(d AS DATE) AS rate_date
         FROM (SELECT currency_code, min(rate_date) AS lo, max(rate_date) AS hi
               FROM best GROUP BY 1) b,
              generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(d))
SELECT days.rate_date, days.currency_code, best.exchange_rate_to_usd
FROM days ASOF JOIN best
  ON days.currency_code = best.currency_code AND days.rate_date >= best.rate_date
"""
