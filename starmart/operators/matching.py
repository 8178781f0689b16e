"""Fuzzy matching and entity resolution for customer records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import normalize_name, normalize_phone
from starmart.operators.graphs import connected_components
from starmart.runtime.session import get_shuffle_partitions
from starmart.runtime.workspace import materialize

RECORDS_PER_BLOCK = 1_000


def find_pairs_one_edit_apart(names: DataFrame) -> DataFrame:
    """Return row pairs ``(A, B)`` whose distinct ``Name`` values have a Levenshtein distance of 1,
    measured in code points. Each side is the full row as a struct; ``NameId`` must be unique.

    To avoid a cross join, each name is hashed once in full and once per code point with that code
    point omitted. A substitution produces the same hash at the same position, and an insertion
    produces a deletion hash equal to another name's full hash.

    A name's hash is the XOR of its (position, code point) hashes, so all variants are computed in
    linear time. Only the first code point in a run of identical ones is deleted.
    """
    position_window = Window.partitionBy("NameId").orderBy("Place")
    full_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    char_hash = F.xxhash64("Place", "Letter")
    shifted_hash = F.xxhash64(F.col("Place") - 1, "Letter")
    prefix_correction = (
        F.bit_xor(char_hash.bitwiseXOR(shifted_hash))
        .over(position_window)
        .bitwiseXOR(char_hash)
    )
    variants_df = materialize(
        names.repartition("NameId")
        .selectExpr("NameId", "posexplode(split(Name, '')) AS (Place, Letter)")
        .select(
            "NameId",
            "Place",
            F.bit_xor(char_hash).over(full_window).alias("Whole"),
            F.bit_xor(char_hash)
            .over(full_window)
            .bitwiseXOR(char_hash)
            .alias("Blanked"),
            F.bit_xor(shifted_hash)
            .over(full_window)
            .bitwiseXOR(prefix_correction)
            .alias("Shortened"),
            F.lag("Letter")
            .over(position_window)
            .eqNullSafe(F.col("Letter"))
            .alias("Repeats"),
        ),
        "name-variants",
    )
    masked_hashes_df = variants_df.select("Blanked", "Place", "NameId")
    substitutions_df = (
        masked_hashes_df.toDF("Blanked", "Place", "IdA")
        .join(masked_hashes_df.toDF("Blanked", "Place", "IdB"), ["Blanked", "Place"])
        .filter("IdA < IdB")
    )
    deletion_hashes_df = variants_df.filter("NOT Repeats").selectExpr(
        "Shortened AS Whole", "NameId AS IdA"
    )
    full_hashes_df = variants_df.filter("Place = 0").selectExpr(
        "Whole", "NameId AS IdB"
    )
    insertions_df = deletion_hashes_df.join(full_hashes_df, "Whole")
    candidates_df = (
        substitutions_df.select("IdA", "IdB")
        .union(insertions_df.select("IdA", "IdB"))
        .distinct()
    )
    return (
        candidates_df.join(names.selectExpr("NameId AS IdA", "struct(*) AS A"), "IdA")
        .join(names.selectExpr("NameId AS IdB", "struct(*) AS B"), "IdB")
        .filter("levenshtein(A.Name, B.Name, 1) = 1")
        .select("A", "B")
    )


def find_similar_names(
    customers_df: DataFrame, block_size: int = RECORDS_PER_BLOCK
) -> DataFrame:
    """Return customer pairs whose normalized names have an edit ``Distance`` of 0 or 1.

    Matching runs on distinct names, and only the matches are expanded to customer pairs. The
    expansion is split into blocks so that pairs for a very common name span many tasks.
    """
    normalized_df = customers_df.select(
        "Id", normalize_name("CompanyName").alias("Name")
    )
    customer_names_df = materialize(normalized_df, "plain-names").dropna()
    names = materialize(
        customer_names_df.groupBy("Name").agg(
            F.min("Id").alias("NameId"),
            F.ceil(F.count("*") / block_size).alias("Blocks"),
            (F.count("*") > 1).alias("IsShared"),
        ),
        "names",
    )
    exact_matches_df = names.filter("IsShared").selectExpr(
        "Name", "Name AS Other", "Blocks", "0 AS Distance"
    )
    fuzzy_matches_df = find_pairs_one_edit_apart(names).selectExpr(
        "A.Name", "B.Name", "B.Blocks", "1"
    )
    matches_df = materialize(exact_matches_df.union(fuzzy_matches_df), "name-pairs")

    left = customer_names_df.join(matches_df, "Name").selectExpr(
        "Id", "Distance", "Other", "explode(sequence(0, Blocks - 1)) AS Block"
    )
    right = customer_names_df.join(names, "Name").selectExpr(
        "Id AS OtherId", "Name AS Other", "pmod(xxhash64(Id), Blocks) AS Block"
    )
    # Fix the partition count, or Spark would coalesce the blocks because their input is small.
    join_keys = ["Other", "Block"]
    num_partitions = get_shuffle_partitions(customers_df.sparkSession)
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .filter("Distance = 1 OR Id < OtherId")
        .selectExpr(
            "least(Id, OtherId) AS IdA", "greatest(Id, OtherId) AS IdB", "Distance"
        )
    )


def find_identity_clusters(customers_df: DataFrame) -> DataFrame:
    """Cluster customers that are transitively linked by normalized name or phone number.

    Customers sharing a value are linked only to the one with the lowest ID, which yields the same
    connected components as linking every pair.
    """
    match_keys = F.array(normalize_name("CompanyName"), normalize_phone("Phone"))
    customer_keys_df = customers_df.select(
        "Id", F.posexplode(match_keys).alias("Kind", "Value")
    ).dropna()
    shared_keys_df = (
        customer_keys_df.groupBy("Kind", "Value")
        .agg(F.min("Id").alias("FirstId"), F.count("*").alias("Holders"))
        .filter("Holders > 1")
    )
    links_df = customer_keys_df.join(
        materialize(shared_keys_df, "shared-values"), ["Kind", "Value"]
    )
    edges_df = links_df.filter("Id != FirstId").selectExpr("Id AS A", "FirstId AS B")
    components_df = materialize(
        connected_components(edges_df).toDF("CustomerId", "Component"), "components"
    )
    clusters_df = components_df.groupBy("Component").agg(
        F.min("CustomerId").alias("ClusterId"), F.count("*").alias("ClusterSize")
    )
    return (
        customers_df.selectExpr("Id AS CustomerId")
        .join(
            components_df.join(materialize(clusters_df, "clusters"), "Component"),
            "CustomerId",
            "left",
        )
        .selectExpr(
            "CustomerId",
            "coalesce(ClusterId, CustomerId) AS ClusterId",
            "coalesce(ClusterSize, 1) AS ClusterSize",
        )
    )
