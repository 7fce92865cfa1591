"""Personal data, and the words in the same text that give it away.

Fixed patterns find the protected entities.  A document can still reveal an
entity after it is masked, through words that hardly occur without it, wherever
they stand in it.  How
strongly a word does so is estimated from co-occurrence in the whole corpus:
the information that the word gives about the entity (pointwise mutual
information) as a share of the information that the entity itself carries.
Words above a threshold are removed, entities are replaced by their kind.
Most entities occur in one text only, so words are also weighed against what
entities share: a mail domain, a part of a name, the leading digits of a number.

Everything is a Spark expression; no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketprep.llm.corpus import corpus_table, stored

#: Share of an entity's information from which a word is disclosive.
DISCLOSURE = 0.8
#: Distinct texts in which word and entity must meet for an estimate.
SUPPORT = 3

# The patterns never give back what they have taken and start only where an
# earlier start cannot have failed on the same characters, so that their time
# stays linear in the longest texts.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
WORD = r"[\p{L}\p{N}]++"

SPAN = "struct<start:int,end:int,value:string>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_ip(value: Column) -> Column:
    """Four parts of at most 255."""
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))


def is_card(value: Column) -> Column:
    """12 to 19 digits with a valid check digit (Luhn)."""
    reverse = F.reverse(digits(value))

    def worth(place: Column) -> Column:
        digit = F.substring(reverse, place, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(place % 2 == 1, digit).otherwise(F.when(double > 9, double - 9).otherwise(double))

    places = F.sequence(F.lit(1), F.length(reverse))
    total = F.aggregate(places, F.lit(0), lambda sum_, place: sum_ + worth(place))
    return F.when(F.length(reverse).between(12, 19), total % 10 == 0).otherwise(False)


def is_phone(value: Column) -> Column:
    return F.length(digits(value)).between(9, 15)


KINDS: list[tuple[str, str, str | None, Callable[[Column], Column]]] = [
    # kind, pattern, a character that every match holds, test of a match
    ("email", EMAIL, "@", lambda value: F.lit(True)),
    ("ip", IP, None, is_ip),
    ("card", CARD, None, is_card),
    ("phone", PHONE, "+", is_phone),
]


def locate(text: Column, found: Column, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """Places (code points, end exclusive) of those matches of a pattern that
    pass a test.  ``found`` holds all matches; what lies between them gives
    their places."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("between"), found.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["between"])
        end = begin + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        keep = piece["value"].isNotNull() & valid(piece["value"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(F.size(found) > 0, F.aggregate(pieces, start, add, lambda done: done["spans"])).otherwise(none)


def with_entities(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with an array column of spans for each kind."""
    found = {}
    for kind, pattern, mark, _ in KINDS:
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        found[f"__{kind}"] = F.when(F.contains(F.col(text), F.lit(mark)), matches).otherwise(F.array().cast("array<string>")) if mark else matches
    docs = docs.withColumns(found)
    spans = {kind: locate(F.col(text), F.col(f"__{kind}"), pattern, valid) for kind, pattern, _, valid in KINDS}
    return docs.withColumns(spans).drop(*found)


def words_of(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def blanked(text: Column, spans: Column) -> Column:
    """The text with spaces for the spans, so that all else keeps its place."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def blank(done: Column, span: Column) -> Column:
        begin = F.greatest(done["at"], span["start"])
        end = F.greatest(begin, span["end"])
        before = F.substring(text, done["at"] + 1, begin - done["at"])
        return F.struct(end.alias("at"), F.concat(done["text"], before, F.repeat(F.lit(" "), end - begin)).alias("text"))

    return F.aggregate(spans, start, blank, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def traits(entity: Column) -> Column:
    """An entity's value and what it shares with others: the domain and the
    name parts of an address, the leading digits of a number."""
    value, kind = F.lower(entity["value"]), entity["kind"]
    number = digits(value)
    names = F.regexp_extract_all(F.substring_index(value, "@", 1), F.lit(r"\p{L}{3,}+"), F.lit(0))
    of_mail = F.concat(F.array(value, F.concat(F.lit("@"), F.substring_index(value, "@", -1))), names)
    of_ip = F.array(value, *[F.concat(F.substring_index(value, ".", parts), F.lit(".*")) for parts in (3, 2)])
    of_card = F.array(number, F.concat(F.substring(number, 1, 6), F.lit("*")))
    of_phone = F.array(number, *[F.concat(F.substring(number, F.lit(1), F.length(number) - rest), F.lit("*")) for rest in (2, 4, 7)])
    found = F.when(kind == "email", of_mail).when(kind == "ip", of_ip).when(kind == "card", of_card).otherwise(of_phone)
    return F.transform(found, lambda trait: F.concat_ws(":", kind, trait))


def entity_contexts(holders: DataFrame) -> DataFrame:
    """One row per text, trait of an entity in it and distinct word around its
    entities: digest, entity, word."""
    values = F.array_distinct(F.flatten(F.transform("entities", traits)))
    around = F.filter(words_of(F.col("rest")), lambda word: F.length(word) > 1)
    sets = holders.select("digest", values.alias("values"), around.alias("words"))
    return sets.select("digest", "words", F.explode("values").alias("entity")).select("digest", "entity", F.explode("words").alias("word"))


def disclosive_words(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """(entity, word, disclosure) for the words that reveal an entity or a trait of it.

    Everything is counted in distinct texts, so that copies of one document
    neither are evidence nor make a word look common.
    """
    copied = texts.groupBy(F.xxhash64("text").alias("digest")).agg(F.count("*").alias("copies")).where("copies > 1")
    copied = stored(copied, "copied-texts")
    total = max(2, texts.count() - (copied.agg(F.sum(F.col("copies") - 1)).first()[0] or 0))
    # The copies of a text count as one together, so that no text has to be
    # moved to where its copies are.
    shares = texts.withColumn("digest", F.xxhash64("text")).join(copied, "digest", "left")
    shares = shares.select(F.explode(words_of(F.col("text"))).alias("word"), (1 / F.coalesce("copies", F.lit(1))).alias("share"))
    met = contexts.groupBy("entity", "word").agg(F.count("*").alias("together"))
    entities = contexts.select("entity", "digest").distinct().groupBy("entity").agg(F.count("*").alias("entity_texts"))
    frequency = shares.groupBy("word").agg(F.round(F.sum("share")).alias("word_texts"))
    known = met.where(F.col("together") >= SUPPORT).join(entities, "entity").join(frequency, "word")
    given = F.log(total * F.col("together") / (F.col("entity_texts") * F.col("word_texts")))
    own = F.log(total / F.col("entity_texts"))
    return known.withColumn("disclosure", given / F.greatest(own, F.lit(1e-9))).where(F.col("disclosure") >= DISCLOSURE).select("entity", "word", "disclosure")


def word_places(holders: DataFrame, words: DataFrame) -> DataFrame:
    """(digest, words) with the span of every place where a text holds one of
    its ``words``, a table of (digest, word)."""
    pieces = F.arrays_zip(F.split("rest", WORD, -1).alias("between"), F.regexp_extract_all("rest", F.lit(WORD), F.lit(0)).alias("word"))
    pieces = holders.join(words.select("digest").distinct(), "digest", "left_semi").select("digest", F.posexplode(pieces).alias("place", "piece"))
    so_far = Window.partitionBy("digest").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.length("piece.word")
    end = F.sum(F.length("piece.between") + F.coalesce(length, F.lit(0))).over(so_far).cast("int")
    placed = pieces.select("digest", F.lower("piece.word").alias("word"), length.alias("length"), end.alias("end")).join(words, ["digest", "word"])
    span = F.struct((F.col("end") - F.col("length")).alias("start"), F.lit(len(KINDS)).alias("place"), "end", F.lit("word").alias("kind"), F.col("word").alias("value"))
    return placed.groupBy("digest").agg(F.collect_list(span).alias("words"))


def masked(text: Column, spans: Column) -> Column:
    """The text with entities replaced by their kind and other spans removed."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def replace(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        label = F.when(span["kind"] == "word", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.when(span["start"] < done["at"], done).otherwise(F.struct(span["end"].alias("at"), F.concat(done["text"], before, label).alias("text")))

    return F.aggregate(spans, start, replace, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def labelled(kind: str, place: int) -> Column:
    """The spans of one kind, with its name and its place among spans that start together."""
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")))


def count_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``spans`` in order, and ``clean_text``.

    A span has a start and an end (code points, end exclusive) and a kind:
    ``email``, ``ip``, ``card``, ``phone``, or ``word`` for a word that reveals
    one of these anywhere in the text.  ``clean_text`` is null where nothing was found.  Null
    counts as empty; repeated rows stay repeated; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    entities = F.sort_array(F.concat(*[labelled(kind, place) for place, (kind, *_) in enumerate(KINDS)]))
    found = with_entities(texts).withColumn("entities", entities)
    any_found = F.size("entities") > 0
    found = stored(found.select("id", "entities", F.when(any_found, F.xxhash64("text")).alias("digest"), F.when(any_found, F.col("text")).alias("text")), "entities")
    holding = found.where(F.col("digest").isNotNull())
    holders = holding.dropDuplicates(["digest"]).select("digest", "entities", blanked(F.col("text"), F.col("entities")).alias("rest"))
    holders = stored(holders, "entity-texts")
    contexts = entity_contexts(holders)
    words = contexts.join(disclosive_words(texts, contexts), ["entity", "word"]).select("digest", "word").distinct()
    words = stored(words, "revealing-words")  # read twice below
    spans = F.when(F.col("words").isNull(), F.col("entities")).otherwise(F.sort_array(F.concat("entities", "words")))
    done = holding.join(word_places(holders, words), "digest", "left").withColumn("spans", spans)
    done = done.select("id", "spans", masked(F.col("text"), F.col("spans")).alias("clean_text"))
    done = done.unionAll(found.where(F.col("digest").isNull()).select("id", F.col("entities").alias("spans"), F.lit(None).cast("string").alias("clean_text")))
    return done.withColumnRenamed("id", id_col)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How many entities of each kind every document holds, and where they and
    the words that reveal them are."""
    found = sanitise(corpus_table(spark, folder, "documents"))
    counts = [count_kind(kind) for kind, *_ in KINDS]
    entities = F.filter("spans", lambda s: s["kind"] != "word")
    return found.select("doc_id", *counts, F.sha2(span_list(entities), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
