"""Reading the raw histories and the landed responses."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsnap.schemas import PARTITION, PAYLOAD_SCHEMA, RAW_SCHEMAS, STAMP


def read_table(spark: SparkSession, root: str, name: str, schema=None, folder: bool = False) -> DataFrame:
    """Read table `name` below `root`, stored as `name.parquet` or as a partitioned folder `name`.

    A file is read with the explicit schema (no inference pass); a partitioned folder keeps its
    partition column (`ingest_date`), which readers use to prune by day.  `folder` skips the
    file form, for tables this library wrote.
    """
    try:
        if folder:
            raise FileNotFoundError(name)
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(f"{root}/{name}.parquet")
    except (AnalysisException, FileNotFoundError):
        df = spark.read.parquet(f"{root}/{name}")
        if schema is None:
            return df
        cols = [F.col(f.name).cast(f.dataType) for f in schema.fields]
        if PARTITION in df.columns:
            cols.append(F.col(PARTITION))
        return df.select(*cols)


COMPACTIONS = "_compactions"


def histories_dir(spark: SparkSession, root: str) -> str:
    """Folder of the raw histories that readers and loads below `root` use: the newest
    compaction named in its log, or `root` itself before the first one."""
    try:
        log = spark.read.schema("version string").parquet(f"{root}/{COMPACTIONS}")
    except AnalysisException:
        return root
    newest = log.agg(F.max("version").alias("v")).first()["v"]
    return root if newest is None else f"{root}/v={newest}"


COMPUTED_DAY = {"computed": True}


def with_day(df: DataFrame) -> DataFrame:
    """Give a raw table its `ingest_date`.  When the table is not stored by day the column is
    computed from the stamp and marked as such, so readers do not treat it as a partition."""
    if PARTITION in df.columns:
        return df
    return df.withColumn(PARTITION, F.to_date(F.col(STAMP)).alias(PARTITION, metadata=COMPUTED_DAY))


def stored_by_day(df: DataFrame) -> bool:
    """True when `ingest_date` is a stored partition column (so filtering on it prunes files)."""
    return PARTITION in df.columns and not df.schema[PARTITION].metadata.get("computed", False)


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed API responses (`feed_payloads`)."""
    return read_table(spark, root, "feed_payloads", PAYLOAD_SCHEMA)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


@dataclass(frozen=True)
class RawTables:
    """The three raw histories.  Each may span several stores (given history plus new loads)."""

    assets: DataFrame
    exchanges: DataFrame
    markets: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, *roots: str) -> "RawTables":
        """Read the three tables from one or more roots and union them by column name."""
        folders = [histories_dir(spark, root) for root in roots]
        frames = {
            name: [with_day(read_table(spark, folder, name, RAW_SCHEMAS[name])) for folder in folders]
            for name in RAW_SCHEMAS
        }
        return cls(
            assets=_union(frames["tb_assets"]),
            exchanges=_union(frames["tb_exchanges"]),
            markets=_union(frames["tb_markets"]),
        )

    @classmethod
    def load_present(cls, spark: SparkSession, root: str) -> "RawTables":
        """Read the tables that exist below `root`; a missing one reads as empty."""
        frames = {}
        folder = histories_dir(spark, root)
        for name, schema in RAW_SCHEMAS.items():
            try:
                frames[name] = with_day(read_table(spark, folder, name, schema, folder=True))
            except AnalysisException:
                frames[name] = with_day(spark.createDataFrame([], schema))
        return cls.of(frames)

    @classmethod
    def of(cls, tables: dict[str, DataFrame]) -> "RawTables":
        return cls(with_day(tables["tb_assets"]), with_day(tables["tb_exchanges"]),
                   with_day(tables["tb_markets"]))

    def by_name(self) -> dict[str, DataFrame]:
        return {"tb_assets": self.assets, "tb_exchanges": self.exchanges, "tb_markets": self.markets}

    def with_tables(self, **tables: DataFrame) -> "RawTables":
        current = {"assets": self.assets, "exchanges": self.exchanges, "markets": self.markets}
        current.update(tables)
        return RawTables(**current)

    def plus(self, other: "RawTables") -> "RawTables":
        """Rows of both (history plus appended loads)."""
        return RawTables(
            _union([with_day(self.assets), with_day(other.assets)]),
            _union([with_day(self.exchanges), with_day(other.exchanges)]),
            _union([with_day(self.markets), with_day(other.markets)]),
        )
