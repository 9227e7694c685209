"""What bundled episodes cost, from the payment lines delivered with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acoflow.functions.parsing import plain_decimal, to_double

SETTINGS = {"inpatient_paid": ["ip"], "post_acute_paid": ["sn", "hh", "hs"], "outpatient_paid": ["opl"],
            "professional_paid": ["pb"]}


def bundle_episode_costs(lines: DataFrame) -> DataFrame:
    """One row per episode: payments by care setting, and what is left of the target price.

    A later file restates an episode in full, so only the newest file that
    describes it counts. Its date is the latest on any of its rows; undated
    files come last, then the greatest path decides.
    """
    lines = lines.filter(F.col("episode_id").isNotNull()).distinct().join(
        lines.groupBy("file_path").agg(F.max("file_date").alias("dated")), "file_path")
    amount = to_double(plain_decimal("paid_amount"))
    paid = [F.coalesce(F.sum(F.when(F.col("feed").isin(feeds), amount)), F.lit(0.0)).alias(name)
            for name, feeds in SETTINGS.items()]
    episode = F.max(F.when(F.col("feed") == "epi", F.struct("line_id", "bundle_code", "target_price"))).alias("epi")
    per_file = lines.groupBy("episode_id", "dated", "file_path").agg(episode, *paid).filter("epi is not null")
    newest = per_file.groupBy("episode_id").agg(F.max(F.struct("dated", "file_path", "epi", *SETTINGS)).alias("f"))
    out = newest.select("episode_id", "f.epi.bundle_code", to_double(plain_decimal("f.epi.target_price")).alias("target_price"),
                        *(f"f.{name}" for name in SETTINGS))
    total = sum((F.col(name) for name in list(SETTINGS)[1:]), F.col("inpatient_paid"))
    return out.withColumn("total_paid", total).withColumn("difference", F.col("target_price") - F.col("total_paid"))
