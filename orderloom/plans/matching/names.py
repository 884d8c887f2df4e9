"""Fuzzy matching of supplier names within an edit distance of two, without a cross join.

Every name gets a set of signatures (blocking keys) such that two names within two edits always share one.
Only names that share a signature are compared, and no matches are missed.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import normalize_alphanumeric
from orderloom.operators import hot_keys, lookup
from orderloom.session import run_concurrently, get_shuffle_partitions
from orderloom.sources.scratch import intermediates, stage

MAX_DISTANCE = 2

# The number of deletion signatures is quadratic in a name's length, so longer names use letter classes.
_LONG_NAME_THRESHOLD = 64
_NUM_LETTER_CLASSES = 12

# Names that share a signature, and suppliers that share a name, are paired in tiles of about this size.
_TILE_SIZE = 500


def similar_supplier_names(suppliers: DataFrame) -> DataFrame:
    """Return all supplier pairs with names within two edits, ignoring case and non-alphanumeric characters."""
    named = suppliers.select(
        "supplier_id", normalize_alphanumeric("supplier_name").alias("name")
    ).dropna()
    names = stage(_distinct_names(named))
    tasks = [
        lambda: stage(_expand_to_tile_pairs(_match_distinct_names(names))),
        lambda: stage(_build_supplier_tiles(named, names)),
    ]
    return _expand_to_supplier_pairs(*run_concurrently(suppliers.sparkSession, tasks))


def find_similar_names(named: DataFrame) -> DataFrame:
    """Return the unique pairs of supplier ``name`` values within two edits, as ``name_a``, ``name_b``, ``distance``.

    Every name is also paired with itself.
    """
    return _match_distinct_names(stage(_distinct_names(named))).select(
        "name_a", "name_b", "distance"
    )


def _distinct_names(named: DataFrame) -> DataFrame:
    name_counts = named.groupBy("name").agg(
        F.min("supplier_id").alias("name_id"), F.count("*").alias("n_suppliers")
    )
    return name_counts.withColumn("n_tiles", F.ceil(F.col("n_suppliers") / _TILE_SIZE))


def _match_distinct_names(names: DataFrame) -> DataFrame:
    pairs = candidates = stage(
        _generate_candidate_pairs(_build_signature_tiles(names)).distinct()
    )
    for side, hot in zip("ab", hot_keys(candidates, *candidates.columns), strict=True):
        pairs = lookup(pairs, _suffix_columns(names, side), f"name_id_{side}", hot=hot)
    matches = (
        pairs.select("name_a", "name_b", "n_tiles_a", "n_tiles_b")
        .withColumn("distance", F.levenshtein("name_a", "name_b", MAX_DISTANCE))
        .filter(F.col("distance") >= 0)
    )
    return matches.union(names.select("name", "name", "n_tiles", "n_tiles", F.lit(0)))


def _build_signature_tiles(names: DataFrame) -> DataFrame:
    """Collect the name ``ids`` per ``tile`` of each signature shared by multiple names, and stage the result.

    A signature covers nearly the whole name, so common words such as "Limited" do not cause collisions.
    Very short names can still cause skew: after two deletions, thousands may share a signature.
    """
    names = names.repartition(get_shuffle_partitions(names.sparkSession), "name_id")
    length = F.length("name")
    deletions = _deletion_signatures(names.filter(length <= _LONG_NAME_THRESHOLD))
    signatures = deletions.union(
        _letter_class_signatures(
            names.filter(length > _LONG_NAME_THRESHOLD - MAX_DISTANCE)
        )
    )
    # Doubled letters produce duplicate signatures. Both aggregations tolerate them, saving a shuffle each.
    is_shared = (F.min("name_id") < F.max("name_id")).alias("several")
    signature_counts = signatures.groupBy("signature").agg(
        F.count("*").alias("count"), is_shared
    )
    with intermediates() as scope:
        shared_signatures = stage(signature_counts.filter("several").drop("several"))
        (hot,) = hot_keys(shared_signatures, "signature", weight="count")
        tile_counts = shared_signatures.withColumn(
            "n_tiles", F.ceil(F.col("count") / _TILE_SIZE)
        )
        members = lookup(signatures, tile_counts, "signature", "inner", hot)
        tile = F.pmod(F.xxhash64("name_id"), "n_tiles").alias("tile")
        return scope.result(
            members.groupBy("signature", "n_tiles", tile).agg(
                F.collect_set("name_id").alias("ids")
            )
        )


def _generate_candidate_pairs(tiles: DataFrame) -> DataFrame:
    """Return the pairs of distinct names that share a signature, using a separate join key for each tile pair."""
    join_keys = ["signature", "tile_a", "tile_b"]
    tile, ids = F.col("tile"), F.col("ids")
    right_tile = F.explode(F.sequence(tile, F.col("n_tiles") - 1))
    left_tile = F.explode(F.sequence(F.lit(0), tile))
    left = tiles.select(
        "signature",
        tile.alias("tile_a"),
        right_tile.alias("tile_b"),
        ids.alias("ids_a"),
    )
    right = tiles.select(
        "signature", left_tile.alias("tile_a"), tile.alias("tile_b"), ids.alias("ids_b")
    )
    return (
        left.repartition(get_shuffle_partitions(tiles.sparkSession), *join_keys)
        .join(right, join_keys)
        .withColumn("a", F.explode("ids_a"))
        .withColumn("b", F.explode("ids_b"))
        .filter((F.col("tile_a") < F.col("tile_b")) | (F.col("a") < F.col("b")))
        .select(
            F.least("a", "b").alias("name_id_a"),
            F.greatest("a", "b").alias("name_id_b"),
        )
    )


def _deletion_signatures(names: DataFrame) -> DataFrame:
    """Hash each variant of a name with up to two characters deleted. Names within two edits share a variant."""

    def delete_char(text_col: str, position_col: str) -> Column:
        return F.overlay(text_col, F.lit(""), position_col, 1)

    # A position just past the end deletes nothing.
    return (
        names.withColumn("first", F.explode(F.sequence(F.lit(1), F.length("name") + 1)))
        .withColumn("shorter", delete_char("name", "first"))
        .withColumn("second", F.explode(F.sequence("first", F.length("shorter") + 1)))
        .select(
            "name_id", F.xxhash64(delete_char("shorter", "second")).alias("signature")
        )
    )


def _letter_class_signatures(names: DataFrame) -> DataFrame:
    """Hash each name once per way of dropping four of twelve letter classes. Two edits affect at most four classes."""
    class_subsets = [
        list(classes)
        for classes in combinations(
            range(_NUM_LETTER_CLASSES), _NUM_LETTER_CLASSES - 2 * MAX_DISTANCE
        )
    ]

    def hash_class(letter_class: Column) -> Column:
        return F.xxhash64(
            F.filter(
                F.split("name", ""),
                lambda c: F.ascii(c) % _NUM_LETTER_CLASSES == letter_class,
            )
        )

    return (
        names.withColumn(
            "by_class",
            F.transform(
                F.sequence(F.lit(0), F.lit(_NUM_LETTER_CLASSES - 1)), hash_class
            ),
        )
        .withColumn(
            "kept",
            F.explode(F.from_json(F.lit(str(class_subsets)), "array<array<int>>")),
        )
        .select(
            "name_id",
            F.xxhash64(
                "kept", F.transform("kept", lambda k: F.get("by_class", k))
            ).alias("signature"),
        )
    )


def _build_supplier_tiles(named: DataFrame, names: DataFrame) -> DataFrame:
    (hot,) = hot_keys(names, "name", weight="n_suppliers")
    tile = F.pmod(F.xxhash64("supplier_id"), "n_tiles").alias("tile")
    return (
        lookup(named, names, "name", hot=hot)
        .groupBy("name", tile)
        .agg(F.collect_list("supplier_id").alias("ids"))
    )


def _expand_to_tile_pairs(name_pairs: DataFrame) -> DataFrame:
    for side in "ab":
        tiles = F.sequence(F.lit(0), F.col(f"n_tiles_{side}") - 1)
        name_pairs = name_pairs.withColumn(f"tile_{side}", F.explode(tiles))
    return name_pairs


def _expand_to_supplier_pairs(pairs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Explode each pair of tiles into pairs of suppliers."""
    join_keys = {side: [f"name_{side}", f"tile_{side}"] for side in "ab"}
    for side, hot in zip(join_keys, hot_keys(pairs, *join_keys.values()), strict=True):
        pairs = lookup(
            pairs, _suffix_columns(tiles, side), join_keys[side], "inner", hot
        )
    return (
        pairs.repartition(
            get_shuffle_partitions(pairs.sparkSession),
            "name_a",
            "tile_a",
            "name_b",
            "tile_b",
        )
        .select(F.explode("ids_a").alias("a"), "ids_b", "distance")
        .select("a", F.explode("ids_b").alias("b"), "distance")
        .filter((F.col("distance") > 0) | (F.col("a") < F.col("b")))
        .select(
            F.least("a", "b").alias("supplier_id_a"),
            F.greatest("a", "b").alias("supplier_id_b"),
            "distance",
        )
    )


def _suffix_columns(rows: DataFrame, side: str) -> DataFrame:
    return rows.toDF(*(f"{name}_{side}" for name in rows.columns))
