"""Jobs over the document collection: tokenizing, term statistics, text
classifiers, near-duplicate search and topics."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml import classification as mlc
from pyspark.ml import clustering as mlcl
from pyspark.ml import feature as mlf
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import explode_token_counts, explode_tokens, ngrams, whitespace_tokens, words
from quarry.ml import similarity
from quarry.ml.textmodels import naive_bayes_scores
from quarry.operators.relational import splittable
from quarry.plans.topics import copy_stream
from quarry.reporting import report
from quarry.session import new_work_dir
from quarry.sources.files import scan_records, write_records
from quarry.sources.tables import read_table, spread, stream_table
from quarry.streaming.runner import drain


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, tokens``: lower-cased pattern tokens (null for null text)."""
    return _docs(spark, data_dir).select("doc_id", words("text").alias("tokens"))


def _doc_terms(spark: SparkSession, data_dir: str, vocabulary: DataFrame | None = None) -> DataFrame:
    """``doc_id, term, tf``: occurrences of every term in every document.

    With a ``vocabulary`` (few rows, with ``term``) only its terms are counted, and its other columns come along.
    """
    # Java's \W is the same as NON_WORD, and faster to split at.
    rows, tokens = _docs(spark, data_dir), words("text", r"\W+")
    if vocabulary is not None:
        found = explode_tokens(rows, tokens, ["doc_id"], "term").join(F.broadcast(vocabulary), "term")
        return found.groupBy("doc_id", *vocabulary.columns).agg(F.count(F.lit(1)).alias("tf"))
    terms = explode_token_counts(rows, tokens, ["doc_id"], "term", "tf")
    # Each row is counted by itself; only if ids repeat must the rows of a document be added up.
    ids = read_table(spark, data_dir, "documents").groupBy("doc_id").count()
    if ids.where(F.col("count") > 1).isEmpty():
        return terms
    return terms.groupBy("doc_id", "term").agg(F.sum("tf").alias("tf"))


_PATTERN_TOKENS_SQL = "list_filter(regexp_split_to_array(lower(replace(text, 'İ', 'i̇')), '[^A-Za-z0-9_]'), lambda x: x <> '')"


def doc_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space tokens and pattern tokens of every document, with their counts."""
    d = _docs(spark, data_dir)
    ws = whitespace_tokens("text")
    pt = words("text")
    null = F.col("text").isNull()
    return d.select("doc_id", ws.alias("tokens"), F.when(null, None).otherwise(F.size(ws)).alias("n_tokens"),
                    F.when(null, None).otherwise(pt).alias("pattern_tokens"),
                    F.when(null, None).otherwise(F.size(pt)).alias("n_pattern_tokens"))


def _java_split_sql(expr: str, pattern: str) -> str:
    parts = f"regexp_split_to_array({expr}, '{pattern}')"
    keep = f"coalesce(list_position(list_reverse(list_transform({parts}, lambda p: p <> '')), true), 0)"
    return (f"CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} = '' THEN [''] WHEN {keep} = 0 THEN []::VARCHAR[] "
            f"ELSE list_slice({parts}, 1, len({parts}) - {keep} + 1) END")


DOC_TOKEN_COUNTS_SQL = f"""
WITH t AS (SELECT doc_id, text, lower(replace(text, 'İ', 'i̇')) AS low FROM documents),
s AS (SELECT doc_id, text, {_java_split_sql('low', '[ \\t\\n\\x0B\\f\\r]')} AS tokens,
             CASE WHEN text IS NULL THEN NULL ELSE {_PATTERN_TOKENS_SQL} END AS pattern_tokens FROM t)
SELECT doc_id, tokens, len(tokens)::INT AS n_tokens, pattern_tokens, len(pattern_tokens)::INT AS n_pattern_tokens
FROM s
"""


def stop_words() -> list[str]:
    """The platform's default English stop-word list."""
    return mlf.StopWordsRemover.loadDefaultStopWords("english")


def doc_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pattern tokens of every document without English stop words."""
    stops = F.array(*[F.lit(w) for w in sorted({w.lower() for w in stop_words()})])
    t = _tokens(spark, data_dir)
    return t.select("doc_id", F.filter("tokens", lambda x: ~F.array_contains(stops, F.lower(x))).alias("filtered"))


def doc_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word four-grams of every document, in text order."""
    return _tokens(spark, data_dir).select("doc_id", ngrams("tokens", 4).alias("ngrams"))


def doc_term_counts(spark: SparkSession, data_dir: str, vocab_size: int = 3, min_df: int = 2) -> DataFrame:
    """Counts of the most frequent terms (in at least two documents) per document."""
    terms = _doc_terms(spark, data_dir)
    stats = terms.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    vocab = (stats.where(F.col("df") >= min_df).orderBy(F.desc("total"), "term").limit(vocab_size)
             .select("term", "total"))
    # The vocabulary has vocab_size rows, so numbering it in one window is cheap.
    ranked = vocab.select("term", (F.row_number().over(Window.orderBy(F.desc("total"), "term")) - 1)
                          .cast("int").alias("term_index"))
    return _doc_terms(spark, data_dir, ranked).select("doc_id", "term", "term_index", F.col("tf").alias("count"))


FIXED_VOCABULARY = ["the", "and", "of"]


def doc_fixed_vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the terms 'the', 'and' and 'of' in every document."""
    vocab = spark.range(1).select(F.posexplode(F.array(*[F.lit(w) for w in FIXED_VOCABULARY])).alias("term_index", "term"))
    return _doc_terms(spark, data_dir, vocab).select("doc_id", "term", "term_index", F.col("tf").alias("count"))


def doc_hashed_term_counts(spark: SparkSession, data_dir: str, buckets: int = 20) -> DataFrame:
    """Term counts of every document folded into 20 hashed buckets.

    ``doc_id, bucket, count`` for every non-empty bucket; the counts of a
    document add up to its number of pattern tokens.
    """
    t = _tokens(spark, data_dir).where(F.col("tokens").isNotNull())
    tf = mlf.HashingTF(inputCol="tokens", outputCol="_tf", numFeatures=buckets).transform(t)
    arr = vector_to_array("_tf")
    return (tf.select("doc_id", F.posexplode(arr).alias("bucket", "count")).where(F.col("count") > 0)
            .select("doc_id", F.col("bucket").cast("int"), F.col("count").cast("long")))


def doc_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tf * ln((N + 1) / (df + 1))`` for every term of every document."""
    n_docs = read_table(spark, data_dir, "documents").count()
    terms = _doc_terms(spark, data_dir)
    df = splittable(terms.groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    # One row per term is small beside all terms of all documents: hashing it saves sorting those.
    weight = F.col("tf") * F.log((F.lit(n_docs) + 1) / (F.col("df") + 1))
    return terms.join(df.hint("shuffle_hash"), "term").select("doc_id", "term", "tf", weight.alias("tfidf"))


DOC_TFIDF_SQL = f"""
WITH t AS (SELECT doc_id, unnest({_PATTERN_TOKENS_SQL}) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*)::BIGINT AS tf FROM t GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT doc_id, term, tf, tf * ln(((SELECT count(*) FROM documents) + 1.0) / (df + 1.0)) AS tfidf
FROM tf JOIN df USING (term)
"""

DOC_TERM_COUNTS_SQL = f"""
WITH t AS (SELECT doc_id, unnest({_PATTERN_TOKENS_SQL}) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*)::BIGINT AS tf FROM t GROUP BY ALL),
v AS (SELECT term, row_number() OVER (ORDER BY sum(tf) DESC, term) - 1 AS idx FROM tf GROUP BY term
      HAVING count(*) >= 2 ORDER BY sum(tf) DESC, term LIMIT 3)
SELECT doc_id, term, idx::INT AS term_index, tf AS count FROM tf JOIN v USING (term)
"""

DOC_FIXED_VOCABULARY_COUNTS_SQL = f"""
WITH t AS (SELECT doc_id, unnest({_PATTERN_TOKENS_SQL}) AS term FROM documents)
SELECT doc_id, term, (list_position(['the', 'and', 'of'], term) - 1)::INT AS term_index, count(*)::BIGINT AS count
FROM t WHERE term IN ('the', 'and', 'of') GROUP BY ALL
"""

DOC_NGRAMS_SQL = f"""
WITH t AS (SELECT doc_id, text, {_PATTERN_TOKENS_SQL} AS tok FROM documents)
SELECT doc_id, CASE WHEN text IS NULL THEN NULL WHEN len(tok) < 4 THEN []::VARCHAR[]
  ELSE list_transform(range(1, len(tok) - 2), lambda i: array_to_string(list_slice(tok, i, i + 3), ' ')) END AS ngrams
FROM t
"""


def doc_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-dimensional word vectors; each document is the mean of its words'.

    The texts are trained on in as many parts as the table is read in; the parts' vectors are averaged.
    """
    tokens = _tokens(spark, data_dir)
    path = new_work_dir(spark, "document-tokens")
    tokens.write.parquet(path)  # the fit passes over them several times
    # Null texts are left out when reading: a filter before would compute the tokens again.
    t = spark.read.parquet(path).where(F.col("tokens").isNotNull())
    model = mlf.Word2Vec(vectorSize=3, minCount=0, seed=42, numPartitions=tokens.rdd.getNumPartitions(),
                         inputCol="tokens", outputCol="_v").fit(t)
    return model.transform(t).select("doc_id", vector_to_array("_v").alias("vector"))


# ---------------------------------------------------------------- classifiers

def _labelled(spark: SparkSession, data_dir: str):
    docs = _docs(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").cast("double").alias("label"))
    # A row with a null quality teaches nothing, but its document isn't unlabelled.
    return docs.join(labels.where(F.col("label").isNotNull()), "doc_id"), docs.join(labels, "doc_id", "left_anti")


def _ws_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", F.coalesce(whitespace_tokens("text"), F.array().cast("array<string>")))


def fit_quality_model(train: DataFrame, job: str) -> PipelineModel:
    """A logistic model over hashed tokens of ``text``, fitted to ``label``."""
    hashing = mlf.HashingTF(inputCol="tokens", outputCol="features", numFeatures=1000)
    # The fit passes over the rows many times; it and the accuracy share one tokenization.
    rows = hashing.transform(_ws_tokens(train)).select("features", "label").persist()
    fitted = mlc.LogisticRegression(maxIter=10, regParam=0.001).fit(rows)
    accuracy = fitted.transform(rows).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    rows.unpersist()
    report(job, train_accuracy=accuracy)
    return PipelineModel([hashing, fitted])


def predict_quality(model: PipelineModel, rows: DataFrame, ids: list[str]) -> DataFrame:
    """``ids, probability, prediction`` for a table or a stream with ``text``."""
    p1 = F.get(vector_to_array("probability"), 1)
    return model.transform(_ws_tokens(rows)).select(*ids, p1.alias("probability"), F.when(p1 > 0.5, 1).otherwise(0).alias("prediction"))


def text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality predicted for unlabelled documents by a hashed-token logistic model."""
    train, unlabelled = _labelled(spark, data_dir)
    return predict_quality(fit_quality_model(train, "text_classifier"), unlabelled, ["doc_id"])


def line_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every line of the text topic, by a model trained on the
    labelled documents and stored before the stream starts."""
    work = new_work_dir(spark, "line-quality")
    fit_quality_model(_labelled(spark, data_dir)[0], "line_quality_stream").write().save(f"{work}/model")
    return score_lines(spark, stream_table(spark, data_dir, "log_records"), f"{work}/model", f"{work}/scores", f"{work}/checkpoint")


def score_lines(spark: SparkSession, records: DataFrame, model_path: str, out_path: str, checkpoint: str) -> DataFrame:
    """Score the text topic's records of a stream with a stored model, and
    return all scores in ``out_path``.  A later call with the same checkpoint goes
    on where this one stopped, without losing or repeating a record."""
    lines = copy_stream(records).withColumn("text", F.col("value").cast("string"))
    scores = predict_quality(PipelineModel.load(model_path), lines, ["partition", "offset"])
    drain(scores, checkpoint, sink_path=out_path)
    return spark.read.schema(scores.schema).parquet(out_path)


def text_classifier_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``text_classifier``, with buckets and penalty chosen by 2-fold cross-validation."""
    train, unlabelled = _labelled(spark, data_dir)
    hashing = {n: mlf.HashingTF(inputCol="tokens", outputCol=f"features_{n}", numFeatures=n) for n in (10, 100, 1000)}
    lr = mlc.LogisticRegression(maxIter=10)
    grid = ParamGridBuilder().addGrid(lr.featuresCol, [h.getOutputCol() for h in hashing.values()]).addGrid(lr.regParam, [0.1, 0.01]).build()
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"),
                        numFolds=2, seed=42)
    path = new_work_dir(spark, "labelled-tokens")
    _ws_tokens(train).select("label", "tokens").write.parquet(path)
    # Each fold is kept while its settings are tried, so tokens are hashed before and not once more in every setting.
    model = cv.fit(PipelineModel(list(hashing.values())).transform(spark.read.parquet(path)).drop("tokens"))
    buckets = {h.getOutputCol(): n for n, h in hashing.items()}
    settings = [{"numFeatures": buckets[m[lr.featuresCol]], "regParam": m[lr.regParam]} for m in grid]
    best = max(range(len(grid)), key=lambda i: model.avgMetrics[i])
    report("text_classifier_tuned", settings=[dict(s, auc=a) for s, a in zip(settings, model.avgMetrics)],
           chosen=settings[best])
    return predict_quality(PipelineModel([hashing[settings[best]["numFeatures"]], model.bestModel]), unlabelled, ["doc_id"])


def train_test_parts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """About 60 % and 40 % of the documents by a hash of their id, so the parts
    are the same however the rows are partitioned."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(10))
    return rows.where(part < 6), rows.where(part >= 6)


def doc_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on 60 % of labelled documents,
    scored on the other 40 %."""
    docs = _tokens(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").where(F.col("quality").isNotNull()) \
        .select("doc_id", F.col("quality").alias("label"))
    rows = docs.join(labels, "doc_id")
    train, test = train_test_parts(rows)
    scored = naive_bayes_scores(train, test, "doc_id", "tokens", "label", smoothing=1.0)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    report("doc_naive_bayes", test_accuracy=acc)
    return scored


# ---------------------------------------------------------------- similarity and topics

def doc_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document pairs whose word sets are closer than Jaccard distance 0.6."""
    return similarity.jaccard_pairs(_tokens(spark, data_dir), "doc_id", "tokens", 0.6, names=("doc_a", "doc_b"))


def doc_nearest_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two documents nearest to the first document that has any word."""
    sets = _tokens(spark, data_dir).where(F.size("tokens") > 0)
    key = sets.agg(F.min("doc_id")).first()[0]
    if key is None:
        return spark.createDataFrame([], "doc_id bigint, distance double")
    return similarity.jaccard_nearest(sets, "doc_id", "tokens", key, 2)


def _topic_model(spark: SparkSession, data_dir: str, k: int, max_iter: int):
    """A topic model over all terms; every iteration uses all documents.

    The term counts are stored, since the fit passes over them in every iteration.
    """
    t = _tokens(spark, data_dir).where(F.col("tokens").isNotNull())
    cv = mlf.CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=2**31 - 1).fit(t)
    path = new_work_dir(spark, "topic-counts")
    cv.transform(t).select("doc_id", "features", F.size("tokens").alias("n_words")).write.parquet(path)
    counts = spark.read.parquet(path)
    lda = mlcl.LDA(k=k, maxIter=max_iter, seed=42, subsamplingRate=1.0, featuresCol="features").fit(counts)
    return cv, lda, counts


def doc_topics(spark: SparkSession, data_dir: str, k: int = 5, max_iter: int = 10) -> DataFrame:
    """Top three terms of each of five LDA topics over term counts."""
    cv, lda, counts = _topic_model(spark, data_dir, k, max_iter)
    likelihood = lda.logLikelihood(counts)
    # The bound per word; computing it apart would score every document once more.
    report("doc_topics", log_likelihood=likelihood, log_perplexity=-likelihood / counts.agg(F.sum("n_words")).first()[0])
    top = [(r["topic"], rank, cv.vocabulary[i], float(w)) for r in lda.describeTopics(3).collect()
           for rank, (i, w) in enumerate(zip(r["termIndices"], r["termWeights"]))]
    return spark.createDataFrame(top, "topic int, term_rank int, term string, weight double")


def doc_topic_mixtures(spark: SparkSession, data_dir: str, k: int = 5, max_iter: int = 10) -> DataFrame:
    """Every document's topic mixture under the same model."""
    _, lda, counts = _topic_model(spark, data_dir, k, max_iter)
    return lda.transform(counts).select("doc_id", vector_to_array("topicDistribution").alias("mixture"))


# ---------------------------------------------------------------- exchange as text

def scan_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents written as headerless ``|``-separated text and read back
    with declared types, to show that nothing is lost on the way."""
    path = new_work_dir(spark, "document-text")
    docs = read_table(spark, data_dir, "documents")
    write_records(docs, path)
    return scan_records(spark, path, docs.schema)


SCAN_CSV_ROUND_TRIP_SQL = "SELECT doc_id, text, lang, source, n_chars FROM documents"
