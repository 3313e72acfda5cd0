"""Parquet storage for a tokenized corpus, supporting selective reads of documents and columns.

`<folder>/shards` holds one row per document, sorted by ascending `doc_id` within and across files.
Token ids are a dictionary-encoded list column and counts are delta-encoded. Row group and page
sizes are set explicitly, and page indexes let readers skip pages outside a `doc_id` range.
`<folder>/manifest` has one row per shard and is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    octet_length,
    size,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.token_ids import token_ids
from forecourt.runtime import broadcast_if_few_rows, materialize
from forecourt.sources.folders import escape_glob

# The shard count equals the session's shuffle partition count, unless shards would be too small or too large.
MIN_SHARD_DOCUMENTS = 250
RESERVED_COLUMNS = ("doc_id", "shard", "n_tokens", "ids", "row", "text")
MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet file layout settings. Smaller row groups and pages make selective reads cheaper.

    With `dictionary` disabled, token ids are also delta-encoded, which suits very large vocabularies.
    """

    documents_per_shard: int = 50_000
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    documents_per_page: int = 256
    dictionary: bool = True
    compression: str = "zstd"

    def write_options(self) -> dict[str, str | int | bool]:
        return {
            "compression": self.compression,
            # Parquet v2 delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary#doc_id": False,
            "parquet.enable.dictionary#n_tokens": False,
            "parquet.enable.dictionary#ids.list.element": self.dictionary,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.documents_per_page,
            # The writer only checks page and row group sizes periodically, so bound the interval in rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.documents_per_page,
        }


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int | None,
        layout: StorageLayout = StorageLayout(),
        metadata: Sequence[str] = (),
    ) -> None:
        """Tokenize each full text, append `end_id` and write the ids. The folder must not already contain a store.

        A null or empty text is stored as just `end_id`. Rows with a duplicate `doc_id` are all kept, shortest text
        first, and may span shards. A null `doc_id` sorts first. Columns listed in `metadata` are also stored, and
        other columns are ignored regardless of name. Empty input produces an empty store.
        """
        if conflicts := [name for name in metadata if name.lower() in RESERVED_COLUMNS]:
            raise ValueError(f"the store needs the names {conflicts} itself")
        # Sort before tokenizing, or sampling for range partitioning would tokenize the texts a second time.
        tokenized = (
            _partition_by_shard(
                docs.select(col("doc_id").cast("long"), "text", *metadata),
                layout.documents_per_shard,
            )
            .withColumn("ids", token_ids("text", tokenizer_file, end_id))
            .withColumns(
                {"shard": spark_partition_id(), "n_tokens": size("ids").cast("long")}
            )
            .select("doc_id", "shard", "n_tokens", "ids", *metadata)
        )
        tokenized.write.options(**layout.write_options(), maxRecordsPerFile=0).parquet(
            f"{self.folder}/shards"
        )

        shard_stats = (
            self._shards()
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                count("*").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
            )
        )
        start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        shard_stats.withColumn("start", start_offset).write.parquet(
            f"{self.folder}/manifest"
        )

    def manifest(self) -> DataFrame:
        """Return each shard's `doc_id` range, document and token counts, and global token offset (`start`)."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{escape_glob(self.folder)}/manifest"
        )

    def tokens(
        self, first_doc_id: int | None = None, last_doc_id: int | None = None
    ) -> DataFrame:
        """Read `doc_id`, `n_tokens`, `ids`, metadata, `shard` and `row` for an inclusive `doc_id` range.

        Only pages that overlap the range and belong to the selected columns are decoded.
        """
        df = self._shards().withColumn("row", col("_metadata.row_index"))
        if first_doc_id is not None:
            df = df.filter(col("doc_id") >= first_doc_id)
        if last_doc_id is not None:
            df = df.filter(col("doc_id") <= last_doc_id)
        return df

    def positions(self) -> DataFrame:
        """Return each document's `shard`, `row`, `n_tokens` and global token offset (`start`) without reading `ids`."""
        manifest = self.manifest().selectExpr("shard", "start AS shard_start")
        offset_in_shard = F.sum("n_tokens").over(
            Window.partitionBy("shard").orderBy("row")
        ) - col("n_tokens")
        return (
            self.tokens()
            .join(broadcast_if_few_rows(manifest, manifest.count()), "shard")
            .select(
                "doc_id",
                "shard",
                "row",
                "n_tokens",
                (col("shard_start") + offset_in_shard).alias("start"),
            )
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.parquet(f"{escape_glob(self.folder)}/shards")


def _partition_by_shard(docs: DataFrame, documents_per_shard: int) -> DataFrame:
    """Range-partition and sort the rows into storage order, with one partition per shard."""
    id_counts = docs.groupBy("doc_id").count()
    n_rows, max_rows_per_id = id_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(
        math.ceil(n_rows / documents_per_shard),
        min(n_partitions, n_rows // MIN_SHARD_DOCUMENTS),
        1,
    )

    sort_keys = ["doc_id", octet_length("text"), xxhash64("text")]
    if max_rows_per_id <= documents_per_shard:
        partitioned = docs.repartitionByRange(n_shards, "doc_id")
    else:
        # A row id breaks ties between duplicates. Materialize it so task retries partition them deterministically.
        with_row_ids = materialize(
            docs.withColumn("row", monotonically_increasing_id()), "numbered"
        )
        partitioned = with_row_ids.repartitionByRange(n_shards, *sort_keys, "row").drop(
            "row"
        )
    return partitioned.sortWithinPartitions(*sort_keys, "text")
