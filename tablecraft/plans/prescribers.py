"""Prescribers compared with their peers of the same specialty."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.profile import ranked_values
from tablecraft.operators.records import PHYSICIANS, Field, ingest
from tablecraft.plans.consolidation import consolidate_strict
from tablecraft.session import read_table, stored

#: Physician records with the specialty beside the medical school.
SPECIALISTS = replace(PHYSICIANS, fields=(*PHYSICIANS.fields, Field("specialty", 12)))

#: The comparison over the views ``consolidated`` and ``specialists`` (``npi, specialty``).
PEERS_SQL = """
WITH c AS (SELECT npi, CAST(coalesce(sum(total_claim_count), 0) AS BIGINT) AS claims,
                  CAST(coalesce(sum(total_claim_count) FILTER (drug_opioid_flag = 'Y'), 0) AS BIGINT) AS opioid_claims FROM consolidated GROUP BY npi),
p AS (SELECT npi, specialty, claims, opioid_claims, opioid_claims / nullif(claims, 0) AS opioid_share FROM c JOIN specialists USING (npi))
SELECT npi, specialty, claims, opioid_claims, opioid_share, peers, peer_median, CASE WHEN opioid_share IS NOT NULL THEN below / peers END AS share_below
FROM (SELECT *, (SELECT count(q.opioid_share) FROM p q WHERE q.specialty = p.specialty) AS peers,
             (SELECT median(q.opioid_share) FROM p q WHERE q.specialty = p.specialty) AS peer_median,
             (SELECT count(*) FROM p q WHERE q.specialty = p.specialty AND q.opioid_share < p.opioid_share) AS below FROM p)
"""


def compare_with_peers(consolidated: DataFrame, specialists: DataFrame) -> DataFrame:
    """One row per prescriber: claims, the opioid share of them, and where that share stands among the specialty's.

    ``peers`` counts the specialty's prescribers with any claims, ``peer_median`` is the
    median of their shares, and ``share_below`` the fraction with a strictly lower share.
    Ranks come from one distributed sort, so a specialty with very many prescribers spreads
    over many tasks.
    """
    claims = F.coalesce("total_claim_count", F.lit(0)).cast("long")
    one = consolidated.groupBy("npi").agg(F.sum(claims).alias("claims"), F.sum(F.when(F.col("drug_opioid_flag") == "Y", claims).otherwise(0)).alias("opioid_claims"))
    one = stored(one.join(specialists.select("npi", "specialty"), "npi").withColumn("opioid_share", F.try_divide("opioid_claims", "claims")), "prescriber_peers")
    ranked = stored(ranked_values(one.where("opioid_share is not null"), ["specialty"], ["opioid_share"], ["npi"]), "prescriber_peers")
    sizes = ranked.groupBy("specialty").agg(F.count(F.lit(1)).alias("peers"))
    middle = ranked.join(sizes, "specialty").where("rank0 = (peers - 1) div 2 or rank0 = peers div 2")
    specialties = sizes.join(middle.groupBy("specialty").agg(F.avg("opioid_share").alias("peer_median")), "specialty")
    below = ranked.groupBy("specialty", "opioid_share").agg(F.min("rank0").alias("below"))
    out = one.join(specialties, "specialty", "left").join(below, ["specialty", "opioid_share"], "left")
    return out.select("npi", "specialty", "claims", "opioid_claims", "opioid_share", F.coalesce("peers", F.lit(0)).alias("peers"), "peer_median",
                      (F.col("below") / F.col("peers")).alias("share_below"))


def prescriber_peers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every prescriber of the strict consolidation against the peers of the same specialty."""
    drugs, physicians, prescriptions = (read_table(spark, folder, t) for t in ("drug_lines", "physician_lines", "prescription_lines"))
    return compare_with_peers(consolidate_strict(drugs, physicians, prescriptions), ingest(physicians, SPECIALISTS).accepted)
