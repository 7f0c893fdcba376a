"""Class rebalancing with SMOTE (Chawla et al., 2002) followed by ENN cleaning (Wilson, 1972).

Samples have a unique ``key``, a ``label`` and a ``features`` vector. ``group_cols``, such as a
fold number, define groups that are rebalanced independently but in the same Spark jobs.
``search_scope`` selects exact or approximate nearest-neighbour search.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.cluster import TASK_ROWS, materialize, get_parallelism, materialize_stage
from riskframe.functions.draws import SEED, choice, uniform
from riskframe.operators.joins import (
    SizedTable,
    lookup_join,
    materialize_small_with_size,
    compute_table_size,
)
from riskframe.operators.neighbours import EXACT, with_neighbours
from riskframe.operators.ranking import with_rank
from riskframe.operators.splitting import stratified_split

SMOTE_NEIGHBOURS = 5
ENN_NEIGHBOURS = 3

# Together with the label, these columns uniquely identify a row in a balanced dataset.
SAMPLE_KEY_COLUMNS = ("is_synthetic", "member_no")


def _compute_class_deficits(
    samples: DataFrame, label: str, group_cols: Sequence[str]
) -> SizedTable:
    """Return each minority class's size and the row count needed to match the majority class."""
    majority_size = F.max("class_size").over(Window.partitionBy(*group_cols))
    class_counts = samples.groupBy(*group_cols, label).agg(
        F.count("*").alias("class_size")
    )
    deficit = majority_size - F.col("class_size")
    return materialize_small_with_size(
        class_counts.withColumn("lacking", deficit).filter("lacking > 0")
    )


def minority_samples(samples: DataFrame, label: str) -> DataFrame:
    """Return the samples of every class smaller than the majority class."""
    return lookup_join(
        samples, _compute_class_deficits(samples, label, ()), [label], "left_semi"
    )


def _generate_synthetic_ids(deficits: DataFrame) -> DataFrame:
    """Generate one row per class and synthetic_no, in blocks to spread the work across tasks."""
    spark = deficits.sparkSession
    block_size = TASK_ROWS.of(spark)
    blocks = deficits.selectExpr(
        "*", f"explode(sequence(1, lacking, {block_size})) AS first_no"
    )
    ids_expr = (
        f"explode(sequence(first_no, least(first_no + {block_size - 1}, lacking)))"
    )
    return blocks.repartition(get_parallelism(spark), *blocks.columns).selectExpr(
        "* EXCEPT (first_no, lacking)", f"{ids_expr} AS synthetic_no"
    )


def generate_smote_samples(
    samples: DataFrame,
    key: str,
    label: str,
    group_cols: Sequence[str] = (),
    search_scope: float = EXACT,
    seed: int = SEED,
) -> DataFrame:
    """Generate the synthetic samples needed for each class to match the majority class size.

    Each row interpolates, by the fraction ``gap``, between a random sample of its class
    (``base_id``) and one of that sample's nearest same-class neighbours (``neighbour_id``).
    In a single-sample class, the sample is used as its own neighbour.
    """
    class_keys = [*group_cols, label]
    row_keys = [*class_keys, "synthetic_no"]
    deficits = _compute_class_deficits(samples, label, group_cols)
    minority = lookup_join(samples, deficits, class_keys, "left_semi")
    knn_df = with_neighbours(
        minority, [key], SMOTE_NEIGHBOURS, class_keys, search_scope
    ).selectExpr(
        *class_keys,
        f"{key} AS base_id",
        "features AS base",
        f"if(size(neighbours) > 0, neighbours.member.{key}, array({key})) AS partners",
    )
    knn_df = materialize(knn_df)
    base_samples = compute_table_size(
        with_rank(knn_df, class_keys, ["base_id"], "base_no", "n_bases")
    )
    neighbour_features = knn_df.selectExpr(
        *group_cols, "base_id AS neighbour_id", "base AS neighbour"
    )

    random_draws = _generate_synthetic_ids(deficits.rows).withColumns(
        {
            "base_no": choice(F.col("class_size"), seed, "base", *row_keys),
            "gap": uniform(seed, "gap", *row_keys),
        }
    )
    neighbour_id = F.get(
        "partners", choice(F.size("partners"), seed, "neighbour", *row_keys).cast("int")
    )
    pairs = lookup_join(
        random_draws, base_samples, [*class_keys, "base_no"]
    ).withColumn("neighbour_id", neighbour_id)
    interpolation_expr = "zip_with(base, neighbour, (start, end) -> start + gap * (end - start)) AS features"
    return lookup_join(
        pairs, neighbour_features, [*group_cols, "neighbour_id"]
    ).selectExpr(*row_keys, "base_id", "neighbour_id", "gap", interpolation_expr)


def oversample(
    samples: DataFrame,
    key: str,
    label: str,
    group_cols: Sequence[str] = (),
    search_scope: float = EXACT,
    seed: int = SEED,
) -> DataFrame:
    """Union the original and SMOTE samples. Original samples use their key as member_no."""
    original_df = samples.selectExpr(
        *group_cols, label, "false AS is_synthetic", f"{key} AS member_no", "features"
    )
    synthetic_df = (
        generate_smote_samples(samples, key, label, group_cols, search_scope, seed)
        .withColumnRenamed("synthetic_no", "member_no")
        .withColumn("is_synthetic", F.lit(True))
    )
    return original_df.unionByName(synthetic_df, allowMissingColumns=True)


def flag_enn_kept(
    samples: DataFrame,
    keys: Sequence[str],
    label: str,
    group_cols: Sequence[str] = (),
    search_scope: float = EXACT,
) -> DataFrame:
    """Add a ``kept`` flag, true when all of a sample's nearest neighbours share its label."""
    knn_df = with_neighbours(
        samples, [*keys, label], ENN_NEIGHBOURS, group_cols, search_scope
    )
    labels_match_expr = (
        f"forall(neighbours, other -> other.member.{label} = {label}) AS kept"
    )
    return knn_df.selectExpr(*samples.columns, labels_match_expr)


def rebalance(
    samples: DataFrame,
    key: str,
    label: str,
    group_cols: Sequence[str] = (),
    search_scope: float = EXACT,
    seed: int = SEED,
) -> DataFrame:
    """Oversample with SMOTE, then compute the ENN ``kept`` flag over all resulting rows."""
    balanced_df = materialize(
        oversample(samples, key, label, group_cols, search_scope, seed)
    )
    return flag_enn_kept(
        balanced_df, SAMPLE_KEY_COLUMNS, label, group_cols, search_scope
    )


def rebalance_and_split(
    samples: DataFrame, key: str, label: str, seed: int = SEED
) -> DataFrame:
    """Rebalance the samples and set each row's outcome to train, test or removed (by ENN)."""
    spark = samples.sparkSession
    flagged_df = materialize_stage(
        spark, lambda: rebalance(samples, key, label, seed=seed)
    )
    split_df = stratified_split(
        flagged_df.filter("kept"), label, [label, *SAMPLE_KEY_COLUMNS], seed=seed
    )
    retained_df = split_df.selectExpr(
        "* EXCEPT (kept, is_test)", "if(is_test, 'test', 'train') AS outcome"
    )
    removed_df = flagged_df.filter("NOT kept").selectExpr(
        "* EXCEPT (kept)", "'removed' AS outcome"
    )
    return retained_df.union(removed_df)
