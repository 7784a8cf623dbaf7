"""Auditing replicas of a web archive with Merkle trees.

One tree is built per file and replica. A leaf hashes one record and its byte range, and an internal
node hashes its ordered children and the range they cover. Matching roots mean that the replicas
agree on the whole file. Otherwise only the mismatched branches are traversed, and only the records
they lead to are re-read to determine which replica is damaged.
"""

import hashlib
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    floor,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from clickstrata.llm import storage, warc
from clickstrata.llm.tasks import Columns, map_groups, staged
from clickstrata.session import shuffle_partitions
from clickstrata.sources import files
from clickstrata.sources.scratch import keeps_only_result

RangeCheck = Callable[[bytes | None, int], str | None]

FANOUT = 16

_NODE_KEY = ["file", "position"]
_RANGE_COLUMNS = ["replica", "file", "position", "offset", "length"]


def _get_byte_ranges(index: DataFrame) -> DataFrame:
    """Return each record's byte range, plus a zero-length sentinel per file for trailing bytes."""
    records = index.select("file", "position", "offset", "length").dropna().distinct()
    end_offset = F.max(col("offset") + col("length"))
    return records.union(
        records.groupBy("file").agg(F.max("position") + 1, end_offset, lit(0))
    )


def _read_ranges(
    split: pa.Table, replicas: Mapping[str, str]
) -> Iterator[bytes | None]:
    """Yield each range's bytes, or None if the file is missing. Trailing bytes yield their count."""
    rows = split.select(_RANGE_COLUMNS).to_pylist()
    try:
        file = storage.open_file(
            files.join(replicas[rows[0]["replica"]], rows[0]["file"])
        )
    except FileNotFoundError:
        yield from [None] * len(rows)
        return
    with file:
        file_size = file.size()
        base_offset = min(file_size, *(row["offset"] for row in rows))
        content = file.read_at(
            max(row["offset"] + row["length"] for row in rows) - base_offset,
            base_offset,
        )
    for row in rows:
        start = row["offset"] - base_offset
        remaining = file_size - row["offset"]
        has_trailing_bytes = not row["length"] and remaining > 0
        yield (
            str(remaining).encode()
            if has_trailing_bytes
            else content[start : start + row["length"]]
        )


def _check_ranges(
    ranges: DataFrame,
    replicas: Mapping[str, str],
    output_column: str,
    check: RangeCheck,
) -> DataFrame:
    """Add a string column by applying ``check`` to each range's bytes and expected length."""
    input_columns = ranges.columns
    group_keys = ["replica", "file", "stretch"]

    def check_split(split: pa.Table) -> Columns:
        results = list(
            map(check, _read_ranges(split, replicas), split["length"].to_pylist())
        )
        return {column: split[column] for column in input_columns} | {
            output_column: results
        }

    schema = ", ".join(map(" ".join, [*ranges.dtypes, (output_column, "string")]))
    partitioned = warc.with_read_split(ranges).repartition(
        shuffle_partitions(ranges.sparkSession), *group_keys
    )
    return map_groups(partitioned, group_keys, check_split, schema)


def _compute_digest(content: bytes | None, length: int) -> str:
    return "" if content is None else hashlib.sha256(content).hexdigest()


def _detect_corruption(content: bytes | None, length: int) -> str | None:
    if content is None:
        return "missing"
    if not length:
        return "surplus" if content else None
    if len(content) < length:
        return "truncated"
    try:
        warc.decode_record(content)
    except warc.CorruptRecordError:
        return "corrupt"
    return None


def _hash_and_materialize_level(nodes: DataFrame, level: int) -> DataFrame:
    """Hash each node's ``content`` with its level and byte range, and materialize the result."""
    digest = sha2(concat_ws(":", lit(level), "offset", "length", "content"), 256)
    return staged(nodes.select(*_RANGE_COLUMNS, digest.alias("digest")))


def _parent_position(fanout: int) -> Column:
    return floor(col("position") / fanout)


def build_merkle_trees(
    index: DataFrame, replicas: Mapping[str, str], fanout: int = FANOUT
) -> list[DataFrame]:
    """Hash the replicas at the given directory URIs and return the tree levels, leaves first.

    Each node has ``replica``, ``file``, ``position``, ``offset``, ``length`` and ``digest``.
    """
    ranges = _get_byte_ranges(index).select(
        explode(lit(list(replicas))).alias("replica"), "*"
    )
    levels = [
        _hash_and_materialize_level(
            _check_ranges(ranges, replicas, "content", _compute_digest), 0
        )
    ]
    max_position = levels[0].agg(F.max("position")).first()[0] or 0
    child_digests = sort_array(collect_list(struct("offset", "digest")))["digest"]
    while fanout ** (len(levels) - 1) <= max_position:
        by_parent = levels[-1].groupBy(
            "replica", "file", _parent_position(fanout).alias("position")
        )
        range_aggs = F.min("offset").alias("offset"), F.sum("length").alias("length")
        nodes = by_parent.agg(
            *range_aggs, array_join(child_digests, "").alias("content")
        )
        levels.append(_hash_and_materialize_level(nodes, len(levels)))
    return levels


def find_mismatched_nodes(
    levels: list[DataFrame], fanout: int = FANOUT
) -> Iterator[DataFrame]:
    """Yield the nodes whose digests differ across replicas, level by level from the roots down."""
    node_window = Window.partitionBy(*_NODE_KEY)
    digests_differ = F.min("digest").over(node_window) != F.max("digest").over(
        node_window
    )
    mismatched = None
    for nodes in reversed(levels):
        if mismatched is not None:
            parents = mismatched.select("file", col("position").alias("parent"))
            children = nodes.withColumn("parent", _parent_position(fanout))
            nodes = children.join(parents, ["file", "parent"], "left_semi").drop(
                "parent"
            )
        mismatched = staged(
            nodes.withColumn("differs", digests_differ)
            .filter("differs")
            .drop("differs")
        )
        yield mismatched


@keeps_only_result
def audit(
    index: DataFrame, replicas: Mapping[str, str], fanout: int = FANOUT
) -> DataFrame:
    """Compare two or more replicas and return each damaged range with its ``replica`` and ``fault``.

    ``replicas`` maps names to directories. A record is ``missing`` if its file is absent,
    ``truncated`` if incomplete, or ``corrupt`` if it fails its own checksums. A valid record is
    ``altered`` if it differs from the majority of valid copies, and ``disputed`` if there is no
    majority. Bytes after a file's last record are ``surplus``. Damage that is identical in all
    replicas is not detected, and files absent from the index are not checked.

    Index rows are deduplicated, rows with an incomplete range are skipped, and other columns are
    ignored. An empty index produces an empty result.
    """
    if len(replicas) < 2 or fanout < 2:
        raise ValueError(
            "an audit needs two replicas, and a node needs room for two children"
        )
    uris = {
        name: files.qualify_path(index.sparkSession, directory)
        for name, directory in replicas.items()
    }
    *_, leaves = find_mismatched_nodes(build_merkle_trees(index, uris, fanout), fanout)
    fault = col("fault")
    votes = col("votes")
    node_window = Window.partitionBy(*_NODE_KEY)
    valid_count = count_if(fault.isNull())
    fault_type = (
        when(fault.isNotNull(), fault)
        .when(
            2 * F.max(votes).over(node_window) <= valid_count.over(node_window),
            "disputed",
        )
        .when(votes < F.max(votes).over(node_window), "altered")
    )
    return (
        _check_ranges(leaves, uris, "fault", _detect_corruption)
        .withColumn("votes", valid_count.over(Window.partitionBy(*_NODE_KEY, "digest")))
        .select(*_RANGE_COLUMNS, fault_type.alias("fault"))
        .filter(fault.isNotNull() & ((col("length") > 0) | (fault == "surplus")))
    )
