"""Explicit schemas of the stored tables and of the typed block table."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Series keys of the two stored daily tables.
CHAIN_KEYS = ("chain_id",)
BAR_KEYS = ("venue", "pair")

# The nine rollup metrics, in table order.
ROLLUP_METRICS = (
    "hash_rate_ehs",
    "difficulty_t",
    "blocks_day",
    "block_fullness",
    "p50_fee",
    "miner_rev",
    "fee_subsidy",
    "tx_rate",
    "retarget_proj",
)

ROLLUP = StructType(
    [
        StructField("chain_id", LongType(), False),
        StructField("date", DateType(), False),
        StructField("hash_rate_ehs", DoubleType()),
        StructField("difficulty_t", DoubleType()),
        StructField("blocks_day", IntegerType()),
        StructField("block_fullness", DoubleType()),
        StructField("p50_fee", DoubleType()),
        StructField("miner_rev", DoubleType()),
        StructField("fee_subsidy", DoubleType()),
        StructField("tx_rate", DoubleType()),
        StructField("retarget_proj", DoubleType()),
    ]
)

BARS = StructType(
    [
        StructField("venue", StringType(), False),
        StructField("pair", StringType(), False),
        StructField("date", DateType(), False),
        StructField("close", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("trades", LongType()),
    ]
)

# Bars that keep the API response they came from; NULL for bars from elsewhere.
BARS_WITH_ORIGIN = StructType(
    [*BARS.fields, StructField("fetched_at", TimestampNTZType()), StructField("response_id", LongType())]
)

BLOCKS = StructType(
    [
        StructField("chain_id", LongType(), False),
        StructField("height", LongType(), False),
        StructField("time", LongType()),
        StructField("date", DateType()),
        StructField("difficulty", DoubleType()),
        StructField("totalfee", LongType()),
        StructField("subsidy", LongType()),
        StructField("fee_p50", LongType()),
        StructField("total_weight", LongType()),
        StructField("txs", LongType()),
        StructField("net_hashps", DoubleType()),
        StructField("has_stats", BooleanType()),
    ]
)

SCHEMA_VERSION = StructType(
    [
        StructField("version", IntegerType(), False),
        StructField("applied_at", TimestampNTZType(), False),
    ]
)

# Current version of the stored table layout.
CURRENT_VERSION = 1


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
