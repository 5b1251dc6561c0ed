"""Fuzzy matching for typos in team names and indicator codes.

Candidate matches are found by joining on deletion variants (the symmetric delete algorithm),
which avoids comparing all pairs of strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.text import (
    WHITESPACE,
    ascii_lower,
    ascii_upper,
    is_blank,
    strip,
    remove_char_at,
)
from fieldtally.operators.components import component_roots
from fieldtally.runtime import checkpoint


def suggest_codes(
    df: DataFrame, registry: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest registered code within `max_distance` edits for each unregistered code.

    Codes are trimmed and uppercased before comparison. `candidates` counts the registered codes tied
    at the minimum distance, and the first in sort order is suggested.
    """
    code = F.col("indicator_code")
    normalized = ascii_upper(strip(code))
    unknown_codes = checkpoint(
        df.groupBy(code)
        .agg(F.count("*").alias("row_count"))
        .filter(~is_blank(code))
        .join(registry, "indicator_code", "left_anti")
    )
    known_codes = registry.select(
        code.alias("suggested_code"), normalized.alias("known")
    )
    # A string more than `max_distance` characters longer than the longest registered code cannot match.
    max_length = known_codes.agg(F.max(F.length("known")) + max_distance).scalar()
    codes_to_match = unknown_codes.select(code, normalized.alias("typed")).filter(
        F.length("typed") <= max_length
    )
    best_matches = (
        _with_deletion_variants(codes_to_match, "typed", max_distance)
        .join(
            _with_deletion_variants(known_codes, "known", max_distance).hint(
                "shuffle_hash"
            ),
            "remnant",
        )
        .select(
            code, "suggested_code", F.levenshtein("typed", "known").alias("distance")
        )
        .filter(F.col("distance") <= max_distance)
        .groupBy(code, "distance")
        .agg(
            F.min("suggested_code").alias("suggested_code"),
            F.count_distinct("suggested_code").cast("int").alias("candidates"),
        )
        .groupBy(code)
        .agg(F.min(F.struct("distance", "suggested_code", "candidates")).alias("best"))
    )
    return unknown_codes.join(best_matches, "indicator_code", "left").select(
        code,
        "row_count",
        "best.suggested_code",
        "best.distance",
        F.zeroifnull("best.candidates").alias("candidates"),
    )


def match_normalized_codes(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Map each unregistered `indicator_code` to the unique `registered_code` with the same normalized form.

    Normalization ignores case, whitespace, underscores and hyphens. Codes left ambiguous or empty are omitted.
    """
    code = F.col("indicator_code")
    normalized = ascii_upper(F.translate(code, WHITESPACE + "_-", "")).alias("plain")
    lookup = registry.groupBy(normalized).agg(
        F.min(code).alias("registered_code"), F.count("*").alias("codes")
    )
    unknown_codes = (
        df.select(code)
        .distinct()
        .join(registry, "indicator_code", "left_anti")
        .select(code, normalized)
    )
    return unknown_codes.join(
        lookup.filter("codes = 1 AND plain != ''"), "plain"
    ).select(code, "registered_code")


def cluster_team_names(df: DataFrame) -> DataFrame:
    """Cluster the spellings of each team name under `main_team`, the most frequent spelling.

    Normalization ignores case, whitespace, underscores and hyphens. Normalized names one edit apart
    are linked, and each connected component forms a cluster.
    """
    team = F.col("team")
    spellings = checkpoint(
        df.groupBy(team)
        .agg(F.count("*").alias("row_count"))
        .filter(~is_blank(team))
        .withColumn("node", ascii_lower(F.translate(team, WHITESPACE + "_-", "")))
    )
    roots = component_roots(
        _build_one_edit_edges(
            _filter_candidate_names(spellings.select("node").distinct())
        )
    )
    members = spellings.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    main_team = F.min(F.struct(-F.col("row_count"), team))["team"]
    clusters = checkpoint(
        members.groupBy("root").agg(
            main_team.alias("main_team"), F.count("*").alias("spellings")
        )
    )
    return members.join(clusters, "root").select(
        team, "row_count", "main_team", "spellings"
    )


def _explode_positions(column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.length(column)))


def _with_deletion_variants(
    df: DataFrame, column: str, max_deletions: int
) -> DataFrame:
    """Explode each row into the variants (`remnant`) of `column` with up to `max_deletions` characters deleted."""
    variants = df.withColumn("remnant", F.col(column))
    for _ in range(max_deletions):
        variant = remove_char_at(F.col("remnant"), F.col("position"))
        variants = variants.withColumn(
            "position", _explode_positions("remnant")
        ).withColumn("remnant", variant)
    return variants.drop("position").distinct()


def _filter_candidate_names(names: DataFrame) -> DataFrame:
    """Keep names that share their first or last half with another name, since one edit leaves one half intact.

    This avoids exploding long free text in the team column into one variant per character.
    """
    halves = names.selectExpr(
        "node", "explode(array(length(node), length(node) - 1)) AS shorter_length"
    ).selectExpr(
        "*",
        "posexplode(array(left(node, shorter_length div 2), right(node, shorter_length div 2))) AS (side, half)",
    )
    # Each name has four blocking keys (two lengths, two halves). If all four are unique to it, it has no match.
    key_owners = halves.groupBy("shorter_length", "side", "half").agg(
        F.expr("if(count(*) = 1, min(node), NULL) AS node")
    )
    isolated_names = key_owners.groupBy("node").count().filter("count = 4")
    return checkpoint(names.join(isolated_names, "node", "left_anti"))


def _build_one_edit_edges(names: DataFrame) -> DataFrame:
    """Build enough edges to connect all `node` values that are one edit apart, directly or transitively."""
    variant_key = ["position", "remnant"]
    variants = (
        names.withColumn("position", _explode_positions("node"))
        .filter("position > 0")
        .withColumn("remnant", remove_char_at(F.col("node"), F.col("position")))
    )
    insertions = variants.join(
        names.selectExpr("node AS remnant"), "remnant", "left_semi"
    ).select("node", "remnant")
    # Names sharing a variant key differ by one substitution. Linking each to the smallest name connects them all.
    shared_variants = checkpoint(
        variants.groupBy(*variant_key)
        .agg(F.min("node").alias("least"), F.count("*").alias("names"))
        .filter("names > 1")
    )
    substitutions = variants.join(shared_variants.hint("merge"), variant_key).select(
        "node", "least"
    )
    return insertions.union(substitutions)
