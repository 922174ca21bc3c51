"""Personal data in texts, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Then the
corpus tells which words reveal such an entity without naming it: those that
make the entity, or the name or domain of an address, likelier than not, and
tell at least a few bits about it. Words that do are treated as personal data
in every text, with the entity or without it. Only words of texts that hold an
entity are ever counted. Everything is a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.session import written

#: Kinds in the order in which spans with the same start are listed. The
#: possessive patterns match what simple greedy ones would, and a match starts
#: only at the start of a run or right after the match before, so that long
#: runs take linear time.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"\p{L}{3,}"
KINDS = ("email", "ip", "card", "phone", "term")

#: Texts with a word, but without the entity, that are assumed besides those seen. With two of them,
#: a word has to stand with an entity three times before it can make the entity likelier than not.
PRIOR_TEXTS = 2
#: Chance of the entity in a text with the word, above which the word discloses it.
THRESHOLD = 0.5
#: What the word has to tell about the entity at least. Entities found everywhere are no secret.
LEAST_BITS = 3
#: Characters on each side of an entity that tell one mention from a copy of another.
AROUND = 24

_SPAN = "array<struct<start: int, kind: int, end: int, value: string>>"


def _digits(value: Column) -> Column:
    return F.translate(value, " ().-+", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."),
                    lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def find_spans(text: Column, pattern: Column | str, kind: str, accept: Callable[[Column], Column],
               hint: Column) -> Column:
    """The accepted matches of ``pattern`` as ``start, kind, end, value``.

    Positions count code points, ends are exclusive. They follow from the
    lengths of the matches and of the texts between them. ``hint`` is a cheap
    test that holds for every text with a match.
    """
    if isinstance(pattern, str):
        pattern = F.lit(pattern)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        end.alias("end"), part["match"].alias("value"))
        accepted = part["match"].isNotNull() & accept(part["match"])
        return F.struct(end.alias("at"), F.when(accepted, F.concat(
            seen["spans"], F.array(span).cast(_SPAN))).otherwise(seen["spans"]).alias("spans"))

    return F.when(hint, F.aggregate(parts, begin, add, lambda seen: seen["spans"])).otherwise(
        F.array().cast(_SPAN))


def personal_spans(text: Column) -> Column:
    """All pattern matches of a text, by start, then kind."""
    def always(value: Column) -> Column:
        return F.lit(True)

    return F.array_sort(F.concat(
        find_spans(text, EMAIL, "email", always, F.contains(text, F.lit("@"))),
        find_spans(text, IP, "ip", _is_ip, text.rlike(r"[0-9]\.[0-9]")),
        find_spans(text, CARD, "card", _is_card, text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}")),
        find_spans(text, PHONE, "phone", _is_phone, text.rlike(r"\+[0-9]"))))


def _entities(spans: Column) -> Column:
    """All values found, and the names and domains of the e-mail addresses among them."""
    addresses = F.transform(F.filter(spans, lambda span: span["kind"] == KINDS.index("email")),
                            lambda span: span["value"])
    names = F.transform(addresses, lambda x: F.concat(
        F.regexp_replace(F.substring_index(x, "@", 1), "[^A-Za-z]+", " "), F.lit("@")))
    domains = F.transform(addresses, lambda x: F.concat(F.lit("@"), F.substring_index(x, "@", -1)))
    return F.array_distinct(F.concat(F.transform(spans, lambda span: span["value"]), names, domains))


def _named(spans: Column) -> Column:
    """The words in the names of the e-mail addresses, in lower case."""
    names = F.transform(F.filter(spans, lambda span: span["kind"] == KINDS.index("email")),
                        lambda span: F.substring_index(span["value"], "@", 1))
    return F.regexp_extract_all(F.lower(F.array_join(names, " ")), F.lit(TERM), F.lit(0))


def _words(text: Column) -> Column:
    """The distinct words of a text outside its e-mail addresses; other patterns hold no letters."""
    return F.array_distinct(F.regexp_extract_all(F.regexp_replace(text, EMAIL, " "), F.lit(TERM), F.lit(0)))


def revealing_terms(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``term``: the words of ``docs`` that disclose an entity.

    Counts are of mentions: texts that have the same characters around their
    first entity, as copies and near copies do, count as one. So do equal
    texts without an entity. A word that is part of the address itself has the
    assumed texts on its side, so that rare addresses count too.
    """
    text = F.coalesce("text", F.lit(""))
    first = F.get("spans", F.lit(0))
    mention = F.xxhash64(F.substring(text, F.greatest(first["start"] - AROUND, F.lit(0)) + 1,
                                     first["end"] - first["start"] + 2 * AROUND))
    held = written(docs.select(text.alias("text"), personal_spans(text).alias("spans"))
                   .where(F.size("spans") > 0)
                   .select(F.xxhash64("text").alias("text_key"), mention.alias("mention"),
                           _entities(F.col("spans")).alias("entities"), _named(F.col("spans")).alias("named"),
                           _words(F.col("text")).alias("words"))
                   .dropDuplicates(["text_key"]))
    entities = (held.select("mention", F.explode("entities").alias("entity")).distinct()
                .groupBy("entity").agg(F.count("*").alias("with_entity")))
    is_named = F.array_contains("named", F.lower("term"))
    # An entity of fewer mentions is only disclosed by words of its own name.
    words = F.when(F.col("with_entity") > PRIOR_TEXTS, F.col("words")).otherwise(
        F.filter("words", lambda word: F.array_contains("named", F.lower(word))))
    together = (held.select("mention", "words", "named", F.explode("entities").alias("entity"))
                .join(entities, "entity")
                .select("mention", "entity", "with_entity", "named", F.explode(words).alias("term"))
                .groupBy("entity", "with_entity", "term", "mention").agg(F.max(is_named).alias("is_named"))
                .groupBy("entity", "with_entity", "term").agg(
                    F.count("*").alias("seen"), F.max("is_named").cast("int").alias("is_named"))
                .withColumn("together", F.col("seen") + PRIOR_TEXTS * F.col("is_named")))
    # Further texts can only lower the chance, so few words are left to count everywhere.
    held_by = (held.select("mention", F.explode("words").alias("term")).distinct()
               .groupBy("term").agg(F.count("*").alias("with_term")))
    hopeful = written(together.join(held_by, "term").where(
        F.col("together") > threshold * (F.col("with_term") + PRIOR_TEXTS)).drop("with_term"))
    terms = hopeful.select("term").distinct()
    everywhere = (docs.select(F.xxhash64(text).alias("text_key"), F.explode(_words(text)).alias("term"))
                  .join(terms, "term").distinct()
                  .join(held.select("text_key", "mention"), "text_key", "left")
                  .select("term", F.coalesce("mention", "text_key").alias("mention")).distinct()
                  .groupBy("term").agg(F.count("*").alias("with_term")))
    n_texts = docs.select(F.xxhash64(text).alias("text_key")).distinct().count()
    chance = F.col("together") / (F.col("with_term") + PRIOR_TEXTS)
    return hopeful.join(everywhere, "term").where(
        (chance > threshold) & (chance * n_texts >= 2 ** LEAST_BITS * F.col("with_entity"))).select("term").distinct()


def _with_spans(docs: DataFrame, threshold: float) -> DataFrame:
    """``doc``, the row as it was, its ``text`` and all ``spans`` in it."""
    text = F.coalesce("text", F.lit(""))
    revealing = written(revealing_terms(docs, threshold))
    terms = written(docs.select(F.xxhash64(text).alias("text_key"), F.explode(_words(text)).alias("term"))
                    .join(revealing, "term").distinct()
                    .groupBy("text_key").agg(F.collect_list("term").alias("terms")))
    rows = (docs.select(F.struct("*").alias("doc"), text.alias("text"))
            .withColumn("text_key", F.xxhash64("text")).join(terms, "text_key", "left"))
    # Words hold letters only, so they can stand in a pattern as they are.
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    found = find_spans(F.col("text"), pattern, "term", lambda word: F.lit(True), F.col("terms").isNotNull())
    return rows.select("doc", "text", F.array_sort(
        F.concat(personal_spans(F.col("text")), found)).alias("spans"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(kinds, span["kind"]), span["start"].cast("string"),
        span["end"].cast("string"))), ",")


def locate_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Counts and positions of the personal data in every whole text.

    ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_term``:
    ``spans`` lists ``kind:start:end`` of everything found, ``base_sha256`` is
    the digest of that list without disclosing terms. A null or empty text has
    no spans. Repeated rows and null ids are kept.
    """
    found = _with_spans(docs.select("doc_id", "text"), threshold)

    def number(kind: str) -> Column:
        of_kind = F.filter("spans", lambda span: span["kind"] == KINDS.index(kind))
        return F.size(of_kind).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda span: span["kind"] != KINDS.index("term"))
    return found.select("doc.doc_id", *map(number, KINDS[:-1]),
                        F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"), number("term"))


def sanitise(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with personal data generalised to its kind, such as ``<email>``.

    Disclosing terms become ``<term>``. Spans that overlap are replaced
    together, by the kind of the first. All columns and rows are kept; a null
    text stays null, and ``n_chars``, if there is one, follows the text.
    """
    found = _with_spans(docs, threshold)
    kinds = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        apart = span["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(
            apart, F.concat(done["out"], gap, F.get(kinds, span["kind"])))
            .otherwise(done["out"]).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.when(F.size("spans") == 0, F.col("doc.text")).otherwise(F.aggregate(
        "spans", begin, replace,
        lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1,
                                                       F.length("text")))))
    new = {"text": F.col("_clean"), "n_chars": F.length("_clean").cast("long")}
    return found.select("doc", clean.alias("_clean")).select(
        *[new.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])
