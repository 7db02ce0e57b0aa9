"""Merchants that are stored several times under differently written names.

The reference table of merchants is keyed by the name as the source sent it, so a name in capitals,
with a space at its end or with decomposed accents is an entry of its own.  The table
``r_companies_same_as`` maps each entry to one entry of its merchant; ``r_companies`` stays as it is.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcvault.sources.vault_store import LOAD_ID, Vault, path_exists

SAME_AS = "r_companies_same_as"
SCHEMA = "company_sk string, company_name string, master_sk string, entries bigint"


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Composed characters in lower case without white space at the ends; Spark has no function for the first."""
    return names.map(lambda n: unicodedata.normalize("NFC", n).lower().strip(), na_action="ignore")


def same_merchants(companies: DataFrame) -> DataFrame:
    """``company_sk, company_name, master_sk, entries`` for each entry with a key.

    Entries whose names differ only in case, outer white space or the composition of characters
    share the smallest of their keys as ``master_sk``; ``entries`` counts them.
    """
    named = companies.where(F.col("company_sk").isNotNull()).select("company_sk", "company_name", plain_name("company_name").alias("_name"))
    masters = named.groupBy("_name").agg(F.min("company_sk").alias("master_sk"), F.count(F.lit(1)).alias("entries"))
    return (
        named.alias("n")
        .join(masters.alias("m"), F.col("n._name").eqNullSafe(F.col("m._name")))
        .select("company_sk", "company_name", "master_sk", "entries")
    )


def stored_same_merchants(vault: Vault) -> DataFrame:
    """The mapping as of the vault's latest load, written with that load's id if it isn't stored yet."""
    schema = vault.spark.createDataFrame([], SCHEMA).schema
    vault.ensure_tables({SAME_AS: schema})
    load_id = vault.committed_load_id()
    if not path_exists(vault.spark, f"{vault.partition_path(SAME_AS, load_id)}/_SUCCESS"):
        vault.write(SAME_AS, same_merchants(vault.read("r_companies", load_id)), load_id)
    return vault.read(SAME_AS, load_id, with_load_id=True).where(F.col(LOAD_ID) == load_id).drop(LOAD_ID)
