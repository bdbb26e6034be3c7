"""Graph jobs over the ``edges`` table: validation, direction classifier and
embeddings. Each public function takes a session and the tables folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import classification, edges as E, embeddings, friends
from rivulet.operators.influence import influence
from rivulet.operators.similar import similar_rows
from rivulet.operators.skip_gram import node_vectors
from rivulet.session import work_path
from rivulet.sources.tables import read_table


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "edges")


def distinct_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.distinct_edges(_edges(spark, base_dir))


def edge_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct pairs with status; written once, partitioned by status, so
    ``status=null_end`` is the quarantine and the rest pass on."""
    out = work_path(spark, "edge_validation")
    E.validate_edges(_edges(spark, base_dir)).write.partitionBy("status").parquet(out)
    return spark.read.parquet(out).select("src", "dst", "copies", "status")


def edge_direction_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.labelled_pairs(_edges(spark, base_dir))


def edge_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.edge_sentences(_edges(spark, base_dir))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.train_test_split(E.labelled_pairs(_edges(spark, base_dir)))


def _written_pairs(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The labelled pairs, written once for all passes over them."""
    path = work_path(spark, "labelled_pairs")
    E.labelled_pairs(edges).write.parquet(path)
    return spark.read.parquet(path)


def index_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both id columns indexed on all labelled pairs, packed as features."""
    from rivulet.operators.indexing import FrequencyIndexer
    pairs = _written_pairs(spark, _edges(spark, base_dir))
    model = FrequencyIndexer(inputCols=classification.ID_COLS,
                             outputCols=classification.INDEX_COLS).fit(pairs)
    return model.transform(pairs).select(
        "src", "dst", "src_indexed", "dst_indexed",
        F.array("src_indexed", "dst_indexed").alias("features"))


def id_index_map(spark: SparkSession, base_dir: str) -> DataFrame:
    from rivulet.operators.indexing import FrequencyIndexer
    pairs = _written_pairs(spark, _edges(spark, base_dir))
    model = FrequencyIndexer(inputCols=classification.ID_COLS,
                             outputCols=classification.INDEX_COLS).fit(pairs)
    return model.index_table(spark).select("col", "id", "pairs", "idx")


@dataclass
class DirectionRun:
    model: PipelineModel
    model_path: str
    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int


def run_direction_classifier(spark: SparkSession, edges: DataFrame) -> DirectionRun:
    """Train on the direction of each distinct edge."""
    return run_classifier(spark, E.train_test_split(E.labelled_pairs(edges)))


def run_classifier(spark: SparkSession, labelled: DataFrame) -> DirectionRun:
    """Fit indexer + assembler + logistic model on the training pairs only, and save the fitted pipeline.

    The labelled, split pairs are written once so that fitting and scoring
    read the same rows (and a lost executor does not recompute the shuffle).
    """
    root = work_path(spark, "pair_classifier")
    labelled.write.partitionBy("part").parquet(f"{root}/pairs")
    pairs = spark.read.parquet(f"{root}/pairs")
    train = pairs.filter(F.col("part") == "train").drop("part")
    test = pairs.filter(F.col("part") == "test").drop("part")
    model = classification.fit_direction_model(train)
    model.write().overwrite().save(f"{root}/model")
    sizes = {r["part"]: r["n"] for r in pairs.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    return DirectionRun(model, f"{root}/model", train, test, sizes.get("train", 0), sizes.get("test", 0))


def logistic_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_direction_classifier(spark, _edges(spark, base_dir))
    row = classification.coefficients(run.model, run.train_rows)
    return spark.createDataFrame([row], "intercept double, coef_src double, coef_dst double, train_rows bigint")


def link_score(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_direction_classifier(spark, _edges(spark, base_dir))
    return classification.score_pairs(run.model, run.test)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_direction_classifier(spark, _edges(spark, base_dir))
    return classification.exact_auc(classification.score_pairs(run.model, run.test))


def roc_auc_binned(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_direction_classifier(spark, _edges(spark, base_dir))
    auc = classification.binned_auc(run.model, run.test, 1000)
    return spark.createDataFrame([(auc,)], "auc double")


def direction_job(spark: SparkSession, edges: DataFrame, show: bool = True) -> DataFrame:
    """The whole classifier job: one row of train_rows, test_rows and test AUC."""
    run = run_direction_classifier(spark, edges)
    scored = classification.score_pairs(run.model, run.test)
    if show:
        scored.select("src", "dst", "label", "prediction").show()
    auc = classification.exact_auc(scored)
    return auc.select(F.lit(run.train_rows).cast("bigint").alias("train_rows"),
                      F.lit(run.test_rows).cast("bigint").alias("test_rows"), "auc")


def edge_direction_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return direction_job(spark, _edges(spark, base_dir))


def part_graph_summary(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """edges, pairs, positives, train_rows and test AUC of the classifier on
    an arbitrary edge list."""
    path = work_path(spark, "part_graph_edges")
    edges.write.parquet(path)
    edges = spark.read.parquet(path)
    stats = E.labelled_pairs(edges).agg(F.count(F.lit(1)).alias("pairs"),
                                        F.sum("label").cast("bigint").alias("positives")).first()
    n_edges = edges.count()
    run = run_direction_classifier(spark, edges)
    auc = classification.exact_auc(classification.score_pairs(run.model, run.test))
    return auc.select(F.lit(n_edges).cast("bigint").alias("edges"),
                      F.lit(stats["pairs"]).cast("bigint").alias("pairs"),
                      F.lit(stats["positives"] or 0).cast("bigint").alias("positives"),
                      F.lit(run.train_rows).cast("bigint").alias("train_rows"), "auc")


# --- friendships ---------------------------------------------------------------

def _friends(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Users and friendships; the friendships are written once for all passes over them."""
    users = read_table(spark, base_dir, "users")
    path = work_path(spark, "friendships")
    friends.friendships(_edges(spark, base_dir), users).write.parquet(path)
    return users, spark.read.parquet(path)


def user_friend_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many friends each user has in either direction and in both."""
    users = read_table(spark, base_dir, "users")
    return friends.friend_counts(users, friends.friendships(_edges(spark, base_dir), users))


def friend_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of users who are linked by mutual friendships, directly or through others."""
    users = read_table(spark, base_dir, "users")
    return friends.friend_groups(users, friends.friendships(_edges(spark, base_dir), users))


def friend_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five new friends for every user: strangers with whom they share friends, best matches first."""
    _, known = _friends(spark, base_dir)
    return friends.suggestions(known)


def user_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """The influence of every user: more when influential users point to them."""
    users, known = _friends(spark, base_dir)
    return influence(users, known)


def link_prediction_job(spark: SparkSession, base_dir: str, show: bool = True) -> DataFrame:
    """Train a model that tells friends from strangers, save it, and report the pairs and the test AUC."""
    users, known = _friends(spark, base_dir)
    run = run_classifier(spark, friends.labelled_friends(users, known))
    scored = classification.score_pairs(run.model, run.test)
    if show:
        scored.select("src", "dst", "label", "prediction").show()
    n_friends, n_pairs = known.count(), run.train_rows + run.test_rows
    return classification.exact_auc(scored).select(
        F.lit(n_friends).cast("bigint").alias("friends"), F.lit(n_pairs - n_friends).cast("bigint").alias("non_friends"),
        F.lit(run.train_rows).cast("bigint").alias("train_rows"), F.lit(run.test_rows).cast("bigint").alias("test_rows"), "auc")


# --- embeddings -----------------------------------------------------------------

def _stored_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "node_vectors")


def edge_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    return embeddings.edge_vectors(_edges(spark, base_dir), _stored_vectors(spark, base_dir))


def edge_vector_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    return embeddings.rank_by_vector(edge_embeddings(spark, base_dir))


def edge_vector_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    return embeddings.top_by_vector(edge_embeddings(spark, base_dir), 20)


def similar_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five users with the most similar vectors for every user; the id -1 stands for no user."""
    known = _stored_vectors(spark, base_dir).where("node_id <> -1")
    return similar_rows(known, "node_id", "vector", embeddings.EMBED_DIM)


def learn_node_vectors(spark: SparkSession, edges: DataFrame, seed: int = 42) -> DataFrame:
    """Fit skip-gram node vectors on all usable edges and keep them as a table."""
    out = work_path(spark, "node_vectors")
    node_vectors(edges, embeddings.EMBED_DIM, seed).write.parquet(out)
    return spark.read.parquet(out)


def node_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    return learn_node_vectors(spark, _edges(spark, base_dir))


def edge_embedding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn node vectors, average them per edge, list the top 20 edges."""
    edges = _edges(spark, base_dir)
    nodes = learn_node_vectors(spark, edges).select(
        F.col("node").cast("bigint").alias("node_id"), "vector")
    vectors = embeddings.edge_vectors(edges, nodes)
    return embeddings.top_by_vector(vectors, 20)
