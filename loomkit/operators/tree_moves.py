"""Moving many branches of a tree, each request seeing the effect of those before.

Whether a request is valid depends on where its new parent lies at that moment,
and that only on the units which requests name.  So every request climbs from its
new parent: up to the nearest unit above that has been moved, over to the place
that this unit went to, and on.  All requests climb at once, one such step in each
round; one waits where an earlier request for a unit on its way isn't decided yet.
A round moves a few columns of the requests, never the tree.

Where the tree meets the requests, it is on the left of a semi or left join: only
the right side of these is ever broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.functions import paths
from loomkit.operators.ids import sequential_ids
from loomkit.session import checkpointed
from loomkit.sources.sinks import written

UNKNOWN, ROOT, BELOW_ITSELF = "no such unit", "the root cannot move", "the new parent lies below the unit"


def _upwards(moves: DataFrame) -> DataFrame:
    """Add ``way``: the new parent and all units above it, nearest first, that
    some request moves."""
    units = moves.select(F.col("unit").alias("above")).distinct()
    each = moves.select("move_id", F.explode(paths.prefixes(F.col("target"))).alias("p")).select(
        "move_id", F.col("p.prefix").alias("above"), F.col("p.distance").alias("distance"))
    ways = (each.join(units, "above", "left_semi").groupBy("move_id")
            .agg(F.sort_array(F.collect_list(F.struct("distance", "above"))).alias("way")))
    none = F.array().cast("array<struct<distance:int,above:array<array<bigint>>>>")
    return moves.join(ways, "move_id", "left").withColumn("way", F.coalesce("way", none))


def _climbed(state: DataFrame) -> DataFrame:
    """One step for every undecided request."""
    asked = state.filter("accepted IS NULL").select(
        F.col("move_id").alias("asker"), "unit", F.explode("climb").alias("c"))
    events = state.select(F.col("move_id").alias("at"), F.col("unit").alias("above"), F.lit(1).alias("kind"),
                          F.lit(None).cast("bigint").alias("asker"), F.col("accepted").isNull().alias("open"),
                          F.when(F.col("accepted"), F.struct("way")).alias("went"))
    questions = asked.select(F.col("asker").alias("at"), F.col("c.above"), F.lit(0).alias("kind"), "asker",
                             F.lit(False).alias("open"), F.lit(None).cast(events.schema["went"].dataType).alias("went"),
                             F.col("c.distance"), (F.col("c.above") == F.col("unit")).alias("itself"))
    earlier = Window.partitionBy("above").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, -1)
    answers = (events.unionByName(questions, allowMissingColumns=True)
               .withColumn("wait", F.coalesce(F.max("open").over(earlier), F.lit(False)))
               .withColumn("next", F.last("went", ignorenulls=True).over(earlier)).filter("kind = 0"))
    stops = (answers.filter("itself OR wait OR next IS NOT NULL").groupBy(F.col("asker").alias("move_id"))
             .agg(F.min_by(F.struct("itself", "wait", "next"), "distance").alias("stop")))
    joined = state.join(stops, "move_id", "left")
    stop, undecided = F.col("stop"), F.col("accepted").isNull()
    jumps = undecided & stop.isNotNull() & ~stop["itself"] & ~stop["wait"]
    return joined.select(
        "move_id", "unit", "target", "way",
        F.when(~undecided, F.col("accepted")).when(stop.isNull(), True).when(stop["itself"], False).alias("accepted"),
        F.when(jumps, stop["next"]["way"]).otherwise(F.col("climb")).alias("climb"))


def judged_moves(nodes: DataFrame, moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted requests (move_id, unit, target) and rejected ones (move_id,
    reason).  ``moves`` has move_id, node_path and new_parent_path, named by the
    paths in ``nodes``, and is applied by ascending move_id."""
    parsed = moves.select("move_id", paths.parse_path(F.col("node_path")).alias("unit"),
                          paths.parse_path(F.col("new_parent_path")).alias("target"))
    wanted = parsed.select(F.explode(F.array("unit", "target")).alias("levels"))
    known = nodes.select("levels").join(wanted, "levels", "left_semi").distinct().withColumnRenamed("levels", "l")
    named = (parsed.join(known.withColumn("u", F.lit(True)), F.col("unit") == F.col("l"), "left").drop("l")
             .join(known.withColumn("t", F.lit(True)), F.col("target") == F.col("l"), "left").drop("l"))
    reason = F.when(F.col("u").isNull() | F.col("t").isNull(), UNKNOWN).when(F.size("unit") == 0, ROOT)
    named = checkpointed(named.select("move_id", "unit", "target", reason.alias("reason")))
    state = checkpointed(_upwards(named.filter("reason IS NULL").drop("reason"))
                         .select("*", F.lit(None).cast("boolean").alias("accepted"), F.col("way").alias("climb")))
    while state.filter("accepted IS NULL").take(1):
        state = checkpointed(_climbed(state))
    rejected = named.filter("reason IS NOT NULL").select("move_id", "reason").union(
        state.filter("NOT accepted").select("move_id", F.lit(BELOW_ITSELF)))
    return state.filter("accepted").select("move_id", "unit", "target"), rejected


def _folders(nodes: DataFrame) -> DataFrame:
    """Every path directly above one of the tree, as the text ``folder``, with the
    ``highest`` first number among the labels directly below it."""
    return (nodes.filter(F.size("levels") > 0)
            .select(paths.parent_text(paths.path_text(F.col("levels"))).alias("folder"),
                    F.element_at("levels", -1)[0].alias("number"))
            .groupBy("folder").agg(F.max("number").alias("highest")))


def _new_labels(folders: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add ``label`` to accepted requests: they continue the numbers found
    directly below their new parent, in any path."""
    parents = accepted.select(paths.path_text(F.col("target")).alias("parent")).distinct()
    # Folders without a row of their own still name labels below the folders above them.
    below = folders.select("folder", "highest", F.posexplode(paths.text_prefixes(F.col("folder"))).alias("k", "parent"))
    label = F.get(F.split("folder", "/"), F.col("k") + 1)
    number = F.when(F.col("parent") == F.col("folder"), F.col("highest")).otherwise(
        F.substring_index(label, ".", 1).try_cast("bigint"))
    highest = (below.select("parent", number.alias("number")).join(parents, "parent", "left_semi").groupBy("parent")
               .agg(F.max("number").alias("highest")))
    numbered = sequential_ids(accepted, [F.col("move_id")], "k", group_by=["target"])
    return (numbered.withColumn("parent", paths.path_text(F.col("target"))).join(highest, "parent", "left")
            .withColumn("label", (F.coalesce("highest", F.lit(0)) + F.col("k")).cast("string")))


def _deepest(each: DataFrame, key: str, placed: DataFrame) -> DataFrame:
    """For each path (``key`` and ``levels``), the nearest moved unit at or above
    it, as ``up``, and the text of the labels below that unit, as ``rest``."""
    prefixes = each.select(key, "levels", F.explode(paths.prefixes(F.col("levels"))).alias("p")).select(
        key, "levels", F.col("p.prefix").alias("unit"), F.col("p.distance").alias("distance"))
    rest = F.substring(paths.path_text(F.slice("levels", F.size("unit") + 1, F.col("distance"))), 2, 1 << 30)
    return (prefixes.join(placed.select("unit"), "unit", "left_semi").select(key, "unit", "distance", rest.alias("rest"))
            .groupBy(key).agg(F.min_by(F.struct(F.col("unit").alias("up"), "rest"), "distance").alias("m"))
            .select(key, "m.up", "m.rest"))


def _moved_folders(folders: DataFrame, places: DataFrame) -> DataFrame:
    """The folders at or below moved units and their new paths, as ``folder`` and
    ``folder_path``.  ``places`` has the new path ``text`` of each moved ``unit``."""
    above = folders.select("folder", F.explode(paths.text_prefixes(F.col("folder"))).alias("unit"))
    nearest = (above.join(places.select("unit"), "unit", "left_semi").groupBy("folder")
               .agg(F.max(F.length("unit")).alias("size")).withColumn("unit", F.expr("left(folder, size)")))
    return nearest.join(places, "unit", "left").select(
        "folder", F.concat("text", F.expr("substring(folder, size + 1)")).alias("folder_path"))


def moved_tree(nodes: DataFrame, accepted: DataFrame) -> DataFrame:
    """All columns of ``nodes`` and ``new_path``, after the accepted requests.

    What lies in the same folder moves alike, so only folders look for moved units
    above them.  Requests are written first: where they are few, their known size
    lets the tree meet them without being shuffled."""
    accepted = written(accepted, "accepted_moves")
    folders = checkpointed(_folders(nodes))
    last = (_new_labels(folders, accepted).groupBy("unit")
            .agg(F.max_by(F.struct("target", "label"), "move_id").alias("m")).select("unit", "m.target", "m.label"))
    last = checkpointed(last)
    above = _deepest(last.select("unit", F.col("target").alias("levels")).withColumnRenamed("unit", "own"), "own", last)
    # The text from a known place down: the root, or the unit ``up``, whose own place is added until none is left.
    fixed = F.when(F.col("up").isNull(), paths.path_text(F.col("target"))).otherwise(F.col("rest"))
    placed = checkpointed(last.join(above, last["unit"] == above["own"], "left").select(
        "unit", "up", F.concat(fixed, F.col("label"), F.lit("/")).alias("text")))
    while placed.filter("up IS NOT NULL").take(1):
        upper = placed.select(F.col("unit").alias("up"), F.col("up").alias("up2"), F.col("text").alias("text2"))
        placed = checkpointed(placed.join(upper, "up", "left").select(
            "unit", F.col("up2").alias("up"), F.concat(F.coalesce("text2", F.lit("")), "text").alias("text")))
    places = written(placed.select(paths.path_text(F.col("unit")).alias("unit"), "text"), "moved_units")
    # Most of the tree may have moved, so this side is never broadcast.
    moved = _moved_folders(folders, places).hint("merge")
    path = paths.path_text(F.col("levels"))
    found = (nodes.withColumn("unit", path).withColumn("folder", paths.parent_text(F.col("unit")))
             .withColumn("label", F.expr("substring(unit, length(folder) + 1)"))
             .join(places, "unit", "left").join(moved, "folder", "left"))
    return found.select(*nodes.columns, F.coalesce(
        "text", F.concat("folder_path", "label"), "node_path").alias("new_path"))
