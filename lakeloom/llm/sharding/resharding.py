"""Move blocks of rows between shards of Parquet files, rewriting only the files that lose rows.

Spark computes file and block sizes, then writes rows directly from the scan to their new files without a shuffle.
The driver collects only one record per file and per block, and both counts are capped.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.frames import collect_bounded, create_small_df
from lakeloom.llm.runtime import unique_column_name
from lakeloom.llm.sharding.flow import Transfer, plan_min_cost_transfers
from lakeloom.storage.location import escape_glob, uri_to_path

ROW_SIZE_EXPR = "coalesce(octet_length(text), 0) + 16L"
BLOCKS_PER_SHARD = 512
MAX_FILES = 1_000_000
MAX_BLOCKS = 2_000_000

_MANIFEST_SCHEMA = "uri string, shard int, rows long, size long"


class ShardFile(NamedTuple):
    uri: str
    shard: int
    rows: int
    size: int


@dataclass(frozen=True)
class ShardLayout:
    """An assignment of Parquet files to shards. Row order within a shard follows the order of ``files``."""

    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def of_files(cls, spark: SparkSession, path: str) -> ShardLayout:
        """Build a layout with one shard per non-empty file of a Parquet table, numbered in file name order."""
        df = spark.read.parquet(path)
        files = _measure_files(df, F.lit(0))
        layout = cls(
            spark,
            df.schema,
            tuple(file._replace(shard=shard) for shard, file in enumerate(files)),
        )
        if files and spark.read.parquet(_path(files[0])).columns != df.columns:
            raise ValueError(
                f"{path} keeps columns in the names of its folders; reshard each folder by itself"
            )
        return layout

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ShardLayout:
        """Load the layout that ``reshard`` wrote to ``folder``."""
        manifest_df = (
            spark.read.parquet(f"{folder}/manifest").orderBy("place").drop("place")
        )
        files = tuple(
            ShardFile(*row) for row in collect_bounded(manifest_df, "files", MAX_FILES)
        )
        return cls(spark, spark.read.parquet(f"{folder}/schema").schema, files)

    @property
    def sizes(self) -> Counter[int]:
        sizes: Counter[int] = Counter()
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def even_capacities(self, num_shards: int) -> list[int]:
        return [-(-self.sizes.total() // num_shards)] * num_shards

    def read(self) -> DataFrame:
        """Read all rows, adding or replacing ``shard`` and ``slot`` (a contiguous, zero-based index in the shard)."""
        row_counts: Counter[int] = Counter()
        file_offsets = []
        for file in self.files:
            file_offsets.append((file.uri, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        df = self.scan(self.files, file_offsets, "shard int, first_slot long")
        row = (
            F.col("row")
            .withField("shard", F.col("shard"))
            .withField("slot", F.expr("first_slot + row_index"))
        )
        return df.select(row.alias("row")).select("row.*")

    def scan(
        self,
        files: Sequence[ShardFile],
        file_metadata: Sequence[tuple],
        metadata_ddl: str,
    ) -> DataFrame:
        """Read each ``row`` of these files with its ``uri`` and ``row_index``, joined to the per-file metadata."""
        df = self.spark.read.schema(self.schema).parquet(*map(_path, files))
        metadata = df.metadataColumn("_metadata")
        indexed_df = df.select(
            F.struct("*"), metadata.file_path, metadata.row_index
        ).toDF("row", "uri", "row_index")
        return indexed_df.join(
            F.broadcast(
                create_small_df(
                    self.spark, file_metadata, f"uri string, {metadata_ddl}"
                )
            ),
            "uri",
        )


def reshard(
    layout: ShardLayout,
    capacities: Sequence[int],
    folder: str,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
) -> ShardLayout:
    """Reshard to the given capacities, moving the fewest bytes. Output goes to ``folder``, which must be new.

    A row's size is the UTF-8 byte length of its ``text`` (0 if null) plus 16. Rows move in contiguous blocks
    regardless of content, so nulls, duplicate rows and large duplicate groups need no special handling, and all
    columns are preserved. A shard may deviate from its planned size by about one block, or by one text if larger.

    Existing files are never modified or deleted. The new manifest references those still in use and is written last,
    so a failed run leaves the old layout intact. An empty layout stays empty.
    """
    transfers = plan_min_cost_transfers(layout.sizes, capacities)
    donor_files = _select_donor_files(layout, transfers)
    rewritten_files = []
    if donor_files:
        min_block_size = sum(file.size for file in donor_files) / MAX_BLOCKS
        block_size = max(
            layout.sizes.total() / len(capacities) / blocks_per_shard, min_block_size
        )
        block_rows = {
            file.uri: math.ceil(file.rows * block_size / file.size)
            for file in donor_files
        }
        targets = _assign_blocks(
            donor_files, _measure_blocks(layout, donor_files, block_rows), transfers
        )
        rewritten_files = _rewrite_files(
            layout,
            donor_files,
            [(uri, block_rows[uri], shards) for uri, shards in targets.items()],
            folder,
        )
    replaced_files = set(donor_files)
    new_layout = replace(
        layout,
        files=(
            *(file for file in layout.files if file not in replaced_files),
            *rewritten_files,
        ),
    )
    layout.scan([], [], "unused int").select("row.*").write.parquet(f"{folder}/schema")
    manifest = [(*file, position) for position, file in enumerate(new_layout.files)]
    create_small_df(layout.spark, manifest, f"{_MANIFEST_SCHEMA}, place int").coalesce(
        1
    ).write.parquet(f"{folder}/manifest")
    return new_layout


def _path(file: ShardFile) -> str:
    return escape_glob(uri_to_path(file.uri))


def _measure_files(df: DataFrame, shard: Column) -> list[ShardFile]:
    uri = df.metadataColumn("_metadata").file_path
    row_sizes_df = df.select(uri, shard, F.expr(ROW_SIZE_EXPR)).toDF(
        "uri", "shard", "size"
    )
    file_stats_df = row_sizes_df.groupBy("uri", "shard").agg(
        F.count("*"), F.sum("size")
    )
    return sorted(
        ShardFile(*row) for row in collect_bounded(file_stats_df, "files", MAX_FILES)
    )


def _select_donor_files(
    layout: ShardLayout, transfers: Sequence[Transfer]
) -> list[ShardFile]:
    """Select just enough trailing files to cover each donor shard's transfers. Rows in other files keep their slots."""
    bytes_to_move: Counter[int] = Counter()
    for transfer in transfers:
        bytes_to_move[transfer.old_shard] += transfer.size
    donor_files = []
    for file in reversed(layout.files):
        if bytes_to_move[file.shard] > 0:
            donor_files.append(file)
            bytes_to_move[file.shard] -= file.size
    return donor_files[::-1]


def _measure_blocks(
    layout: ShardLayout, files: Sequence[ShardFile], block_rows: dict[str, int]
) -> dict[str, list[int]]:
    df = layout.scan(files, list(block_rows.items()), "block_rows long")
    block_texts_df = df.selectExpr(
        "uri", "row_index DIV block_rows AS block", "row.text"
    )
    block_sizes_df = block_texts_df.groupBy("uri", "block").agg(
        F.sum(F.expr(ROW_SIZE_EXPR)).alias("size")
    )
    return dict(
        block_sizes_df.groupBy("uri")
        .agg(F.sort_array(F.collect_list(F.struct("block", "size")))["size"])
        .collect()
    )


def _assign_blocks(
    files: Sequence[ShardFile],
    block_sizes: dict[str, list[int]],
    transfers: Sequence[Transfer],
) -> dict[str, list[int]]:
    """Greedily assign blocks, largest first, to the target shard with the largest remaining quota."""
    blocks_by_donor: dict[int, list[tuple[int, str, int]]] = defaultdict(list)
    for file in files:
        blocks_by_donor[file.shard] += [
            (size, file.uri, block) for block, size in enumerate(block_sizes[file.uri])
        ]
    planned_bytes: dict[int, dict[int, int]] = defaultdict(dict)
    for donor, receiver, size in transfers:
        planned_bytes[donor][receiver] = size

    targets = {file.uri: [file.shard] * len(block_sizes[file.uri]) for file in files}
    surplus: dict[int, int] = defaultdict(int)
    for donor, blocks in blocks_by_donor.items():
        retained_bytes = sum(size for size, _, _ in blocks) - sum(
            planned_bytes[donor].values()
        )
        quotas = planned_bytes[donor] | (
            {donor: retained_bytes} if retained_bytes else {}
        )
        balances = sorted(
            (surplus[shard] - size, shard) for shard, size in quotas.items()
        )
        for size, uri, block in sorted(blocks, reverse=True):
            balance, targets[uri][block] = balances[0]
            heapq.heapreplace(balances, (balance + size, targets[uri][block]))
        surplus.update({shard: balance for balance, shard in balances})
    return targets


def _rewrite_files(
    layout: ShardLayout, files: Sequence[ShardFile], plan: Sequence[tuple], folder: str
) -> list[ShardFile]:
    shard_column = unique_column_name(layout.read(), "to_shard")
    df = layout.scan(files, plan, "block_rows long, targets array<int>")
    sharded_df = df.select(
        "row.*", F.expr("targets[int(row_index DIV block_rows)]").alias(shard_column)
    )
    sharded_df.write.partitionBy(shard_column).parquet(f"{folder}/files")
    return _measure_files(
        layout.spark.read.schema(sharded_df.schema).parquet(
            escape_glob(f"{folder}/files")
        ),
        F.col(shard_column),
    )
