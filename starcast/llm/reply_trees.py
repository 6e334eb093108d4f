"""Convert reply trees to conversations by selecting the best root-to-leaf paths of each tree with self-joins.

The joins use only IDs and scores. Each one doubles the distance to a message's known ancestor (pointer
jumping), so a tree of depth d takes log2(d) rounds. Each round skips messages already resolved to their root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    dense_rank,
    desc,
    desc_nulls_last,
    element_at,
    get,
    isnotnull,
    lit,
    nullif,
    nullifzero,
    sort_array,
    struct,
    transform,
    try_divide,
)

from starcast.llm.staging import stage
from starcast.toolkit.joins import lookup_join
from starcast.toolkit.ordering import top_k_per_group
from starcast.toolkit.reshape import union_all
from starcast.toolkit.scratch import leaves_only_result, release

_MESSAGE = ["tree_id", "message_id"]
_ABOVE = ["tree_id", "above"]


def select_best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the top `branches` paths per tree: `tree_id`, `branch` (1-based), `score`, `turns` and `n_shared`.

    Each turn has a `role` and a `text`. The first `n_shared` turns also appear in a higher-ranked branch.

    Messages need `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`; other columns are
    ignored. A path's score is the mean of its message scores, excluding null and NaN. Unscored paths
    rank last, and ties go to the longer path and then to the lower leaf ID.

    A message whose parent is null or missing is a root. Messages with a null tree or message ID are
    dropped, as are those in or below a cycle. Rows with the same ID are merged, keeping the lowest
    parent ID, the highest score, and the role and text that sort first. A null role or text becomes an
    empty string, and empty input returns no rows. Only the texts on a tree's selected paths are
    collected into a single task, untruncated.
    """
    valid_messages = messages.select(
        *_MESSAGE, "parent_id", "role", "text", "score"
    ).dropna(subset=_MESSAGE)
    score = nullif(col("score").cast("double"), lit(float("nan")))
    nodes = stage(
        valid_messages.groupBy(*_MESSAGE).agg(
            F.min("parent_id").alias("above"), F.max(score).alias("score")
        )
    )
    branch_nodes = _expand_selected_branches(nodes, branches)
    unselected_keys = stage(
        nodes.select(*_MESSAGE).join(branch_nodes, _MESSAGE, "left_anti")
    )
    release(nodes)

    selected_messages = lookup_join(
        valid_messages, _MESSAGE, unselected_keys, how="left_anti"
    ).fillna("", ["role", "text"])
    sorted_messages = sort_array(
        collect_set(struct("message_id", "role", "text"))
    ).alias("said")
    deduplicated = F.filter(
        "said",
        lambda message, idx: ~message.message_id.eqNullSafe(
            get("said", idx - 1).message_id
        ),
    )
    tree_texts = (
        selected_messages.groupBy("tree_id")
        .agg(sorted_messages)
        .select("tree_id", deduplicated.alias("said"))
    )
    turns = transform(
        "places", lambda position: element_at("said", position).dropFields("message_id")
    )
    paths_with_texts = tree_texts.join(
        stage(_build_branch_paths(branch_nodes)), "tree_id"
    )
    return paths_with_texts.select(
        "tree_id", "branch", "score", turns.alias("turns"), "n_shared"
    )


def to_reply_chains(
    turns: DataFrame, conversation_col: str = "conv_id", order_col: str = "turn"
) -> DataFrame:
    """Convert numbered turns to unscored messages, each replying to the previous one.

    All rows are kept, including duplicates. Ties are ordered by role and text, and null turn numbers sort last.
    """
    df = turns.select(
        col(conversation_col).alias("tree_id"),
        col(order_col).alias("turn"),
        "role",
        "text",
    )
    row_number = F.row_number().over(
        Window.partitionBy("tree_id").orderBy(asc_nulls_last("turn"), "role", "text")
    )
    numbered = df.fillna("", ["role", "text"]).select(
        "tree_id", row_number.alias("message_id"), "role", "text"
    )
    return numbered.withColumns(
        {"parent_id": nullifzero(col("message_id") - 1), "score": lit(None)}
    )


@leaves_only_result
def _expand_selected_branches(nodes: DataFrame, branches: int) -> DataFrame:
    """Return one row per message of each selected `branch`, with its `height` above the leaf."""
    path_totals, ancestor_tables = _build_ancestor_tables(nodes)
    leaves = path_totals.join(
        ancestor_tables[0].select(*_ABOVE).distinct().toDF(*_MESSAGE),
        _MESSAGE,
        "left_anti",
    )
    scored_leaves = leaves.withColumn("score", try_divide("total", "n_scored"))
    top_leaves = top_k_per_group(
        scored_leaves,
        ["tree_id"],
        [desc_nulls_last("score"), desc("length"), "message_id"],
        branches,
    )
    rounds = [
        stage(
            top_leaves.select(
                *_MESSAGE,
                col("place").alias("branch"),
                "score",
                "length",
                lit(0).alias("height"),
            )
        )
    ]
    for level, ancestors in enumerate(ancestor_tables[:-1]):
        pending = union_all(rounds).filter(col("length") > 2**level)
        with_ancestor = lookup_join(
            pending, _MESSAGE, ancestors.select(*_MESSAGE, "above"), how="inner"
        )
        ancestor_columns = {
            "message_id": col("above"),
            "height": col("height") + 2**level,
        }
        rounds.append(stage(with_ancestor.withColumns(ancestor_columns).drop("above")))
    return union_all(rounds)


def _build_ancestor_tables(nodes: DataFrame) -> tuple[DataFrame, Sequence[DataFrame]]:
    """Return each message's path totals from the root, and tables where table i has the ancestor 2^i steps `above` it."""
    parents = nodes.select(
        "tree_id", col("message_id").alias("above"), col("message_id").alias("found")
    )
    metrics = {
        "total": coalesce("score", lit(0.0)),
        "n_scored": isnotnull("score").cast("int"),
        "length": lit(1),
    }
    with_parent = lookup_join(nodes, _ABOVE, parents).withColumns(
        {**metrics, "above": col("found")}
    )
    rounds = [stage(with_parent.select(*_MESSAGE, "above", *metrics))]
    is_pending = isnotnull("above")
    prev_n_pending = None
    # Each round resolves at least one message to its root, until none remain or the rest are in or below a cycle.
    while (n_pending := (pending := rounds[-1].filter(is_pending)).count()) not in (
        0,
        prev_n_pending,
    ):
        current_state = union_all(rounds).filter(~is_pending).unionByName(pending)
        ancestor_lookup = current_state.select(
            *_MESSAGE, struct("above", *metrics)
        ).toDF(*_ABOVE, "further")
        sums = [(col(name) + col("further")[name]).alias(name) for name in metrics]
        rounds.append(
            stage(
                lookup_join(pending, _ABOVE, ancestor_lookup).select(
                    *_MESSAGE, "further.above", *sums
                )
            )
        )
        prev_n_pending = n_pending
    return union_all(rounds).filter(~is_pending), [
        round_df.filter(is_pending) for round_df in rounds
    ]


def _build_branch_paths(branch_nodes: DataFrame) -> DataFrame:
    """Return each branch as `places`: the root-to-leaf positions of its messages among the tree's selected messages."""
    tree_window = Window.partitionBy("tree_id").orderBy("message_id")
    is_shared = col("branch") > F.min("branch").over(
        tree_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    ranked = branch_nodes.withColumns(
        {"place": dense_rank().over(tree_window), "is_shared": is_shared}
    )
    positions = sort_array(collect_list(struct("height", "place")), asc=False)["place"]
    return ranked.groupBy("tree_id", "branch").agg(
        F.max("score").alias("score"),
        positions.alias("places"),
        count_if("is_shared").cast("int").alias("n_shared"),
    )
