"""The tree of all beginnings that conversations share, with what a prompt cache would save.

A node is a distinct sequence of first turns.  The tree is built from the leaves
by peeling: at the greatest depth, conversations that end there become nodes.
Their last turn is stripped, nodes with equal remaining turns are merged with the
conversations that end one turn earlier, and so on up to the root.  Each node is
found and summed up in the same step.

Conversations are dealt out by ranges of their sequences of turn hashes, so that
a task holds whole branches, and a beginning that very many conversations share is
spread over several tasks.  Only nodes on the borders of a range are unfinished
then; one more peeling finishes them.  They are at most the turns of two
conversations for each range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.suffix_trees import LeastOf
from shopflow.sources.staging import staged

#: Bytes of a turn's hash.
TURN = 16

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
#: An unfinished node has a ``path`` and ``sizes``.  ``parent_key`` names a parent that is unfinished, ``key`` the node.
_PEELED = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
           "saved_tokens long, ends_sha256 string, key string, parent_key string, path binary, sizes array<int>")
_NO_ENDS = hashlib.sha256().hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: the hashes of its turns in a row, and the characters of each turn."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")
    turn = F.struct("turn", F.md5(content).alias("hash"), F.length(text).alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None)))
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.hash", "")).alias("path"),
                          F.col("turns.size").alias("sizes"))


def _equal_paths(pieces: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """One row for all conversations with the same turns, from sorted pieces of their ids."""
    rows, digest = [], None
    for piece in (piece for batch in pieces for piece in batch.to_dict("records")):
        if rows and rows[-1]["path"] == piece["path"]:
            rows[-1]["n_convs"] += piece["n_convs"]
            digest.update(b",")
        else:
            if rows:
                rows[-1]["ends_sha256"] = digest.hexdigest()
            digest = hashlib.sha256()
            rows.append({**piece, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ids": None})
        digest.update(piece["ids"].encode())
    if rows:
        rows[-1]["ends_sha256"] = digest.hexdigest()
    return pd.DataFrame(rows)


def _shared_turns(paths: list[bytes], depths: np.ndarray) -> np.ndarray:
    """How many first turns each path shares with the one before; -1 for the first path."""
    turns = np.frombuffer(b"".join(paths), np.int64).reshape(-1, 2)
    starts = np.cumsum(depths) - depths
    both = np.minimum(depths[1:], depths[:-1])
    ends = np.cumsum(both)
    place = np.arange(both.sum()) - np.repeat(ends - both, both)
    above, below = (turns[np.repeat(at, both) + place] for at in (starts[:-1], starts[1:]))
    differing = np.append(np.flatnonzero((above != below).any(axis=1)), both.sum())
    return np.append(-1, np.minimum(differing[np.searchsorted(differing, ends - both)] - (ends - both), both))


def _peel(rows: pd.DataFrame, last: bool) -> pd.DataFrame:
    """All nodes of conversations sorted by path, from the deepest to the root.

    Unless this is the ``last`` peeling, nodes that neighbouring ranges may share come back unfinished.
    """
    paths, sizes = rows["path"].tolist(), rows["sizes"].tolist()
    depths = np.array([len(path) // TURN for path in paths])
    shared = _shared_turns(paths, depths)
    least = LeastOf(shared)
    # The turns that a row shares with the first or the last row of the range.
    border = np.maximum(np.minimum.accumulate(np.append(depths[0], shared[1:])),
                        np.minimum.accumulate(np.append(depths[-1], shared[:0:-1]))[::-1])
    place = np.arange(len(rows))
    own = rows[["conv_id", *_SUMS]].assign(row=place, end=np.where(rows["ends_sha256"].notna(), place, -1))
    ending = own.groupby(depths).indices
    nodes, told = own.iloc[:0], []
    for depth in range(depths.max(), -1, -1):
        # Deeper nodes lose their last turn, which makes each a child of the node that it falls together with.
        deeper = nodes
        parts = pd.concat([deeper.assign(n_children=1, end=-1), own.iloc[ending.get(depth, [])]]).sort_values("row")
        if parts.empty:
            continue
        at = parts["row"].to_numpy()
        group = np.cumsum(np.append(True, least(at[:-1] + 1, at[1:]) < depth))
        nodes = parts.groupby(group).agg({"row": "min", "conv_id": "min", "end": "max", **dict.fromkeys(_SUMS, "sum")})
        at = nodes["row"].to_numpy()
        unfinished = (border[at] >= depth) & (not last)
        nodes["key"] = [hashlib.md5(paths[row][:depth * TURN], usedforsecurity=False).hexdigest()
                        if named else None for row, named in zip(at, unfinished | last)]

        parents = nodes.iloc[np.searchsorted(at, deeper["row"], "right") - 1]
        waiting = unfinished[np.searchsorted(at, deeper["row"], "right") - 1]
        told.append(deeper.assign(
            depth=depth + 1, parent_conv_id=parents["conv_id"].astype("Int64").mask(waiting).array,
            parent_key=parents["key"].where(waiting, None).array))
        told.append(nodes[unfinished].assign(depth=depth, path=[paths[row][:depth * TURN] for row in at[unfinished]],
                                             sizes=[sizes[row][:depth] for row in at[unfinished]]))
        nodes = nodes[~unfinished].copy()
        if depth:
            nodes["saved_tokens"] += (nodes["n_convs"] - 1) * [int(sizes[row][depth - 1]) for row in nodes["row"]]
        nodes.loc[nodes["n_children"] == 0, "n_leaves"] = 1
    told = pd.concat([*told, nodes.assign(depth=0)]).reindex(columns=["end", *_column_names()])
    told["ends_sha256"] = rows["ends_sha256"].to_numpy()[told["end"]]
    told.loc[told["end"] < 0, "ends_sha256"] = None
    absent = ["ends_sha256", "key", "parent_key", "path", "sizes"]
    told[absent] = told[absent].astype(object).where(told[absent].notna(), None)
    return told.drop(columns="end")


def _column_names() -> list[str]:
    return [column.split()[0] for column in _PEELED.split(", ")]


def _peel_range(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = _equal_paths(pieces)
    if len(rows):
        yield _peel(rows, last=False)


def _peel_borders(nodes: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    nodes = [*nodes]
    if nodes:
        yield _peel(pd.concat(nodes), last=True)


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per distinct sequence of first turns: who begins with it, how it goes on, and what sharing it saves.

    ``turns`` has conv_id, turn, role and text.  Turns are equal if role and text
    are; null counts as an empty text.  They are ordered by ``turn``, null first, and
    turns with the same number by their content; a repeated row is one more turn.
    ``conversations`` (conv_id) names conversations that may have no turns.  Rows
    without a conv_id belong to no conversation; other columns are ignored.

    A node goes by ``conv_id``, the smallest of its n_convs conversations, and
    ``depth``, its number of turns.  n_children counts the nodes one turn longer,
    n_leaves the childless nodes from this one on.  saved_tokens adds up, from this
    node on, the characters of each node's last turn for all conversations but one.
    ends_sha256 is a digest of the ids of the conversations that end here.  Without
    conversations there are no nodes.
    """
    paths = conversation_paths(turns, conversations)
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = (paths.groupBy("path", "sizes", F.shiftright("conv_id", 12).alias("piece"))
              .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), ids.alias("ids")))
    peeled = staged(pieces.repartitionByRange("path").sortWithinPartitions("path", "piece")
                    .mapInPandas(_peel_range, _PEELED), "conversation-prefixes")
    borders = staged(peeled.where("path IS NOT NULL").repartition(1).sortWithinPartitions("path")
                     .mapInPandas(_peel_borders, _PEELED), "shared-prefixes")
    parents = borders.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    waiting = (peeled.where("path IS NULL AND parent_key IS NOT NULL").join(parents, "parent_key", "left")
               .withColumn("parent_conv_id", F.col("found")))
    nodes = peeled.where("path IS NULL AND parent_key IS NULL").select(_NODE).union(waiting.select(_NODE)).union(
        borders.select(_NODE))
    return nodes.fillna({"ends_sha256": _NO_ENDS})
