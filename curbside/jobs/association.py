"""How strongly places and times go with the outcome of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.jobs.common import clean_table
from curbside.operators.outcomes import OUTCOME_COLUMNS, outcome_counts

FACTORS = ("pickup_point", "req_slot", "req_hour", "req_weekday")


def outcome_association(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square statistic and Cramér's V of each factor's values against the status of requests.

    The requests are counted once, by all factors together. The contingency
    tables are roll-ups of these few counts, with a row per factor value and a
    column per status.
    """
    counts = clean_table(spark, base_dir).where(F.col("status").isNotNull()).groupBy(*FACTORS, "status").agg(F.count("*").alias("n"))
    values = {c: F.col(c) for c in FACTORS} | {"pickup_slot": F.concat("pickup_point", F.lit(", "), "req_slot")}
    pairs = F.array(*[F.struct(F.lit(name).alias("factor"), value.alias("value")) for name, value in values.items()])
    rows = counts.select(F.inline(pairs), "status", "n").where(F.col("value").isNotNull())
    table = outcome_counts(rows, ["factor", "value"], fill_zero=True, weight="n")

    of_factor = Window.partitionBy("factor")
    table = table.withColumn("requests", sum(map(F.col, OUTCOME_COLUMNS)))
    totals = {f"all_{c}": F.sum(c).over(of_factor) for c in ("requests", *OUTCOME_COLUMNS)}
    cells, occurring = [], []
    for outcome in OUTCOME_COLUMNS:
        expected = F.col("requests") * F.col(f"all_{outcome}") / F.col("all_requests")
        occurs = F.col(f"all_{outcome}") > 0
        cells.append(F.when(occurs, F.pow(F.col(outcome) - expected, 2) / expected).otherwise(0.0))
        occurring.append(occurs.cast("long"))
    table = table.withColumns(totals).withColumns({"distance": sum(cells), "statuses": sum(occurring)})
    result = table.groupBy("factor").agg(
        F.sum("requests").alias("requests"),
        F.sum("distance").alias("chi_square"),
        (F.count("*") - 1).alias("more_values"),
        (F.max("statuses") - 1).alias("more_statuses"),
    )
    least = F.least("more_values", "more_statuses")
    return result.select(
        "factor",
        "requests",
        "chi_square",
        (F.col("more_values") * F.col("more_statuses")).alias("degrees_of_freedom"),
        F.when(least > 0, F.sqrt(F.col("chi_square") / (F.col("requests") * least))).alias("cramers_v"),
    )


OUTCOME_ASSOCIATION_SQL = """
WITH pairs AS (
    SELECT 'pickup_point' AS factor, pickup_point AS value, status FROM clean_requests
    UNION ALL SELECT 'req_slot', req_slot, status FROM clean_requests
    UNION ALL SELECT 'req_hour', req_hour, status FROM clean_requests
    UNION ALL SELECT 'req_weekday', req_weekday, status FROM clean_requests
    UNION ALL SELECT 'pickup_slot', pickup_point || ', ' || req_slot, status FROM clean_requests
),
known AS (SELECT * FROM pairs WHERE value IS NOT NULL AND status IS NOT NULL),
n AS (SELECT factor, count(*) AS n, count(DISTINCT value) AS r, count(DISTINCT status) AS c FROM known GROUP BY factor),
by_value AS (SELECT factor, value, count(*) AS of_value FROM known GROUP BY ALL),
by_status AS (SELECT factor, status, count(*) AS of_status FROM known GROUP BY ALL),
cells AS (SELECT factor, value, status, count(*) AS seen FROM known GROUP BY ALL),
chi AS (
    SELECT v.factor, sum((coalesce(seen, 0) - of_value * of_status / n) ** 2 / (of_value * of_status / n)) AS chi_square
    FROM by_value v JOIN by_status s USING (factor) JOIN n USING (factor)
    LEFT JOIN cells k ON k.factor = v.factor AND k.value = v.value AND k.status = s.status
    GROUP BY v.factor
)
SELECT factor, n AS requests, chi_square, (r - 1) * (c - 1) AS degrees_of_freedom,
       CASE WHEN least(r, c) > 1 THEN sqrt(chi_square / (n * (least(r, c) - 1))) END AS cramers_v
FROM chi JOIN n USING (factor)
"""
