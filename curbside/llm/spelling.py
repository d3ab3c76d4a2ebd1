"""Spelling variants: words of a corpus that differ by one inserted, deleted or replaced letter.

A word gets an end mark, and all its rotations are made. The rotation that ends
in an edited letter has everything else of the word as its prefix. So words that
differ in that letter share the prefix, and the word without the letter has the
prefix itself as a rotation. Rotations are sorted and grouped by prefix, and a
scan of each group finds the neighbours. A prefix fixes the place of the edit,
so a group has one word for each letter of the alphabet at most, however common
the words are.

Each word points to its commonest neighbour, its form, if that is common enough
to be the intended spelling. Following forms leads to the root of a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.storage import new_run_dir, write_table

WORD = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "$"  # in no word
LEAST_LETTERS, LEAST_TIMES = 5, 3
COMMONER = 2  # times that a form is commoner than the word, at least


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES) -> DataFrame:
    """The words of all texts with their number of occurrences: ``word``, ``n``.

    Words are runs of Latin letters, lower-cased in A-Z. Short and rare ones are left out.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))).alias("found"))
    words = words.where(F.length("found") >= least_letters).select(F.translate("found", CAPITALS, SMALL).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_times)


def rotations(words: DataFrame) -> DataFrame:
    """All rotations of each word by ``prefix``: whole, and without the last letter, which is the ``edited`` one then.

    In a run of equal letters it makes no difference which one is missing; ``first`` marks the first of them, so
    that a shorter word is found once.
    """
    at = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    turned = F.concat(F.expr("substring(word, at + 1)"), F.lit(END), F.expr("left(word, at)"))
    letter, before = F.expr("substring(word, at, 1)"), F.expr("substring(word, at - 1, 1)")
    whole = F.struct(turned.alias("prefix"), F.lit(False).alias("edited"), F.lit(False).alias("first"))
    edited = F.struct(
        F.expr("left(turned, length(word))").alias("prefix"), F.lit(True).alias("edited"),
        ((F.col("at") == 1) | (letter != before)).alias("first"),
    )
    both = F.when(F.col("at") == 0, F.array(whole)).otherwise(F.array(whole, edited))
    return at.withColumn("turned", turned).select("word", "n", F.explode(both).alias("one")).select("word", "n", "one.*")


def neighbours(words: DataFrame) -> DataFrame:
    """Per word with neighbours their number ``n_near`` and the commonest, ``best`` (of equals the first word)."""
    member = F.struct((-F.col("n")).alias("order"), "word", "edited", "first")
    groups = rotations(words).groupBy("prefix").agg(F.sort_array(F.collect_list(member)).alias("members"))
    groups = groups.where(F.size("members") > 1).select(
        F.filter("members", lambda m: m.edited).alias("replaced"),
        F.filter("members", lambda m: m.edited & m.first).alias("longer"),
        F.get(F.filter("members", lambda m: ~m.edited), F.lit(0)).alias("shorter"),
    )
    common, next_common = F.get("replaced", F.lit(0)), F.get("replaced", F.lit(1))

    def beside(m):
        shorter = F.when(m.first, F.col("shorter"))
        other = F.when(common.word == m.word, next_common).otherwise(common)
        n = F.size("replaced") - 1 + shorter.isNotNull().cast("int")
        return F.struct(m.word.alias("word"), n.alias("n_near"), F.least(other, shorter).alias("best"))

    above = F.struct(F.col("shorter.word").alias("word"), F.size("longer").alias("n_near"), F.get("longer", F.lit(0)).alias("best"))
    found = F.concat(F.transform("replaced", beside), F.when(F.col("shorter").isNotNull(), F.array(above)).otherwise(F.array()))
    near = groups.select(F.explode(found).alias("one")).select("one.*").where("n_near > 0")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def follow(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` leads to over ``root``, a table without circles.

    Every round doubles the length of the paths that are followed.
    """
    spark, paths = forms.sparkSession, forms
    while True:
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        paths = paths.select("word", "root").join(onward, "root", "left")
        paths = paths.select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved"))
        paths = write_table(paths, new_run_dir(spark, "word-roots"))
        if paths.where("moved").isEmpty():
            return paths.select("word", "root")


def spelling_variants(
    docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES, commoner: int = COMMONER
) -> DataFrame:
    """Each word of the corpus with its likely intended spelling.

    Columns: ``word``; ``form``, the commonest word at one letter's distance, if it occurs at least ``commoner``
    (2 or more) times as often, else NULL; ``root``, the end of the chain of forms, the word itself if it has none;
    the counts ``n`` of the word, ``n_near`` of words at one letter's distance, and ``form_n`` of the form.

    NULL and empty texts have no words. Repeated rows count each time. Of equally common neighbours the first in
    code-point order is the form. An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    words = write_table(count_words(docs, text, least_letters, least_times), new_run_dir(spark, "words"))
    enough = -F.col("best.order") >= commoner * F.col("n")
    known = words.join(neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.word")).alias("form"), F.when(enough, -F.col("best.order")).alias("form_n"),
    )
    known = write_table(known, new_run_dir(spark, "word-forms"))
    roots = follow(known.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
