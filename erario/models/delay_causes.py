"""Discover recurring causes of delay in project status and follow-up notes.

1. Compare problem notes (notes on halted works and problems filed in follow-ups) with the rest
   (routine reports and planned next steps). Drop words that are no more frequent in problem notes,
   as they are boilerplate or good news. The remaining vocabulary has no size limit.
2. Cluster words by co-occurrence, since words for the same cause appear in the same notes. Each
   iteration merges every cluster with the one of highest average correlation, until none correlate
   (affinity clustering; Bateni et al., 2017). The data therefore determines the number of causes.
3. Tag each project with the cause mentioned most across all of its notes.
"""

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.text import distinct_words, is_not_blank, text_array, trimmed
from erario.operators.components import connected_components
from erario.operators.numbering import with_block_numbers
from erario.operators.reuse import materialize
from erario.operators.skew import lookup_join
from erario.outputs import Outputs
from erario.sources.catalog import read_table
from erario.sources.usable import filter_valid_registry_rows

_HALTED = "PARALIZADA"
_MIN_NOTES = 3
_MIN_LIFT = 1.3
_MIN_CORRELATION = 0.02
# Minimum z-score of a word's count in problem notes for it to form a single-word cause.
_MIN_STANDALONE_EXCESS = 3
# Word pairs are generated in blocks of this many words to spread a long note across tasks.
_BLOCK_WORDS = 128
_LABEL_WORDS = 5


@dataclass(frozen=True)
class DelayCauses:
    """The discovered `causes`, one row per cause and word, and the `projects` tagged with them."""

    causes: DataFrame
    projects: DataFrame


def _tokenize_notes(status: DataFrame, followup: DataFrame) -> DataFrame:
    """Deduplicate each project's notes, tokenize into ordered `words` and flag `is_problem`."""
    is_halted = F.upper(trimmed("etapa")).eqNullSafe(_HALTED)
    status_notes = filter_valid_registry_rows(status).select(
        "cui", "fecha_registro", "descripcion", is_halted
    )
    unpivoted = F.stack(
        F.lit(2), "problematica", F.lit(True), "proximos_pasos", F.lit(False)
    )
    followup_notes = filter_valid_registry_rows(followup).select(
        "cui", "fecha_registro", unpivoted
    )
    stop_words = text_array(
        map(str.upper, StopWordsRemover.loadDefaultStopWords("spanish"))
    )
    words = F.array_except(distinct_words("note"), stop_words)
    return (
        status_notes.union(followup_notes)
        .toDF("cui", "written", "note", "is_problem")
        .filter(is_not_blank("note"))
        .distinct()
        .select(F.monotonically_increasing_id(), "cui", "is_problem", words)
        .toDF("note_no", "cui", "is_problem", "words")
    )


def _find_problem_words(notes: DataFrame) -> DataFrame:
    """Return each `word` overrepresented in problem notes, its `notes` count and `stands_alone`.

    The correlation of two words that co-occur in n notes is n times the product of their `scale`
    values, minus the product of their `base` values.
    """
    counts = (F.count_if("is_problem").alias("problems"), F.count("*").alias("notes"))
    total_problems, total_notes = notes.agg(*counts).first()
    problem_count = F.col("problems")
    note_count = F.col("notes")
    background_rate = (note_count - problem_count) / max(
        total_notes - total_problems, 1
    )
    is_problem_word = (note_count >= _MIN_NOTES) & (
        problem_count / max(total_problems, 1) > background_rate * _MIN_LIFT
    )
    prior = total_problems / max(total_notes, 1)
    is_standalone = (
        problem_count - note_count * prior
        >= _MIN_STANDALONE_EXCESS * F.sqrt(note_count * prior * (1 - prior))
    )
    scale = F.zeroifnull(
        F.try_divide(
            F.lit(1), F.sqrt(note_count * (1 - note_count / max(total_notes, 1)))
        )
    )
    return (
        notes.select("is_problem", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*counts)
        .filter(is_problem_word)
        .select(
            "word",
            "notes",
            is_standalone,
            scale,
            note_count * scale / max(total_notes, 1) ** 0.5,
        )
        .toDF("word", "notes", "stands_alone", "scale", "base")
    )


def _build_word_pairs(notes: DataFrame, words: DataFrame) -> DataFrame:
    """Return each pair of problem words `a`, `b` once per note, with its scaled `overlap`."""
    last_block = F.floor((F.size("words") - 1) / _BLOCK_WORDS).alias("last")
    word_positions = notes.select(
        "note_no", last_block, F.posexplode("words").alias("place", "word")
    )
    blocks = (
        lookup_join(word_positions, words.select("word", "scale"), ["word"])
        .groupBy(
            "note_no", "last", F.floor(F.col("place") / _BLOCK_WORDS).alias("block")
        )
        .agg(F.collect_list(F.struct("word", "scale")).alias("words"))
    )
    join_keys = ["note_no", "block_a", "block_b"]
    left_blocks = blocks.select(
        "note_no", "block", F.explode(F.sequence("block", "last")), "words"
    )
    right_blocks = blocks.select(
        "note_no", F.explode(F.sequence(F.lit(0), "block")), "block", "words"
    )
    # Blocks explode into far more pairs, so prevent partition coalescing and broadcast joins.
    num_partitions = int(notes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        left_blocks.toDF(*join_keys, "words_a")
        .repartition(num_partitions, *join_keys)
        .join(right_blocks.toDF(*join_keys, "words_b").hint("merge"), join_keys)
        .withColumn("a", F.explode("words_a"))
        .withColumn("b", F.explode("words_b"))
        .filter(
            (F.col("block_a") < F.col("block_b")) | (F.col("a.word") < F.col("b.word"))
        )
        .select("a.word", "b.word", F.col("a.scale") * F.col("b.scale"))
        .toDF("a", "b", "overlap")
    )


def _sum_pair_overlaps(pairs: DataFrame) -> DataFrame:
    pair_keys = (F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    grouped = pairs.filter(F.col("a") != F.col("b")).groupBy(*pair_keys)
    return materialize(grouped.agg(F.sum("overlap").alias("overlap")), "word-pairs")


def _find_merge_partners(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Return each word cluster's most correlated partner, if any exceeds `_MIN_CORRELATION`."""
    sums = F.struct(F.count("*").alias("n"), F.sum("base").alias("base"))
    cluster_stats = materialize(
        words.groupBy("group").agg(sums.alias("sums")), "word-groups"
    )
    for side in ("a", "b"):
        pairs = lookup_join(pairs, cluster_stats.toDF(side, f"of_{side}"), [side])
    correlation_sum = F.col("overlap") - F.col("of_a.base") * F.col("of_b.base")
    correlation = F.round(correlation_sum / F.col("of_a.n") / F.col("of_b.n"), 9).alias(
        "correlation"
    )
    return (
        pairs.select(
            correlation, F.stack(F.lit(2), "a", "b", "b", "a").alias("group", "partner")
        )
        .filter(F.col("correlation") > _MIN_CORRELATION)
        .groupBy("group")
        .agg(F.max(F.struct("correlation", "partner"))["partner"].alias("partner"))
    )


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = lookup_join(df, merges.toDF(column, "merged"), [column], "left")
    return joined.withColumn(column, F.coalesce("merged", column)).drop("merged")


def _cluster_words(notes: DataFrame) -> DataFrame:
    """Assign each problem word a `group`. Each iteration at least halves the merging clusters."""
    words = materialize(
        _find_problem_words(notes).withColumn("group", F.col("word")), "words"
    )
    pairs = _sum_pair_overlaps(_build_word_pairs(notes, words))
    while not (
        partners := materialize(_find_merge_partners(pairs, words), "partners")
    ).isEmpty():
        merges = connected_components(partners)
        words = materialize(_apply_merges(words, "group", merges), "words")
        pairs = _sum_pair_overlaps(
            _apply_merges(_apply_merges(pairs, "a", merges), "b", merges)
        )
    return words


def _label_causes(words: DataFrame) -> DataFrame:
    """Keep clusters that are causes, number them most mentioned first and label by top words."""
    frequency_window = Window.partitionBy("group").orderBy(F.desc("notes"), "word")
    top_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    labels = (
        words.withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= _LABEL_WORDS)
        .groupBy("group")
        .agg(
            F.lower(F.array_join(top_words, ", ")).alias("cause"),
            F.sum("notes").alias("weight"),
            ((F.count("*") > 1) | F.bool_or("stands_alone")).alias("is_cause"),
        )
        .filter("is_cause")
        .orderBy(F.desc("weight"), "cause")
        .withColumns(
            {
                "chunk": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    numbered = with_block_numbers(
        materialize(labels, "causes"), "number", F.col("group")
    )
    causes = numbered.select(
        "group", (F.col("number") - 1).cast("int").alias("cause_no"), "cause"
    )
    cause_words = lookup_join(words, materialize(causes, "causes"), ["group"])
    return materialize(
        cause_words.select("cause_no", "cause", "word", "notes"), "cause-words"
    )


def _tag_projects(notes: DataFrame, causes: DataFrame) -> DataFrame:
    note_words = notes.select("note_no", "cui", F.explode_outer("words").alias("word"))
    mention_counts = (
        lookup_join(note_words, causes, ["word"], "left")
        .groupBy("cui", "cause_no", "cause")
        .agg(F.count("cause_no").alias("mentions"))
    )
    top_cause = F.max(F.struct("mentions", -F.col("cause_no"), "cause_no", "cause"))
    return mention_counts.groupBy("cui").agg(
        *(top_cause[name].alias(name) for name in ("cause_no", "cause", "mentions")),
        F.try_divide(top_cause["mentions"], F.sum("mentions")).alias("cause_share"),
    )


def delay_causes(status: DataFrame, followup: DataFrame) -> DelayCauses:
    """Discover delay causes and tag each project that has notes with its main cause.

    `mentions` counts that cause's words in the project's notes, and `cause_share` is their fraction
    of all the project's cause mentions. The cause is null if the notes mention none.
    """
    notes = materialize(_tokenize_notes(status, followup), "notes")
    causes = _label_causes(_cluster_words(notes))
    return DelayCauses(causes, _tag_projects(notes, causes))


def status_note_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each project's main cause of delay, and publish the causes with all their words."""
    status = read_table(spark, data_dir, "registry_status")
    result = delay_causes(status, read_table(spark, data_dir, "registry_followup"))
    Outputs(spark, output_dir).publish("delay_causes", result.causes)
    return result.projects
