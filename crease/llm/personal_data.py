"""Personal data in texts: e-mail and IP addresses, card and phone numbers, access keys, and
identifiers that only their labels give away.

Fixed patterns find the first kinds.  They also are the seeds of a bootstrap.  A label stands
before a value with a colon, equals or number sign ("phone:", "account no =") or after it in
brackets ("AB12345 (passport)").  A label is trusted when most of the distinct values beside
it are known identifiers, or when it is one of a few words that say so themselves.  All
values beside a trusted label become known, labels are scored again, and so on until no
further label is trusted.  Only the graph of labels and values, with one row for each pair,
takes part in that, not the texts.

Everything is built-in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.spans import find_all, find_where, replace_spans
from crease.sources.workspace import run_folder

KINDS = ("email", "ip", "card", "phone")
KEY = "key"
DISCOVERED = "identifier"
TRUSTED = 0.5  # share of a label's distinct values that must be known
SUPPORT = 3  # known values that stand beside a trusted label at least
#: Labels that need no evidence, as they are written before a value.
SECRET_LABELS = ("password", "passwd", "passphrase", "secret", "api_key", "apikey", "access_token",
                 "token", "ssn", "iban", "passport")

# A run of local-part characters or digits can only match from its start, or from where the
# last match ended (\G); saying so keeps long runs linear.
_LOCAL = r"[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$"
# Keys that services issue in a documented format: Amazon, GitHub, Slack, Google, Stripe, and
# signed web tokens.
_KEY = (r"(?<![A-Za-z0-9_])(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{10,}+"
        r"|AIza[0-9A-Za-z_-]{35}|[rs]k_(?:live|test)_[0-9A-Za-z]{16,}+"
        r"|eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+)(?![A-Za-z0-9_])")
_KEY_START = r"A[KS]IA[0-9A-Z]|gh[pousr]_|xox[abprs]-|AIza|[rs]k_(?:live|test)_|eyJ"

# A labelled value: a phone or card number with blanks, or a run that holds a digit, @ or +.
_VALUE = (r"(?:\+[0-9][\x20().0-9-]{7,}[0-9]|[0-9]{4}(?:[\x20-][0-9]{4}){2}[\x20-][0-9]{1,7}"
          r"|(?=[A-Za-z_.-]*+[0-9@+])(?=[A-Za-z0-9@._+-]{5})[A-Za-z0-9_+]++(?:[@.+-]++[A-Za-z0-9_]++)*+)")
_LABEL_BEFORE = r"[\p{L}_]{2,}+[\x20]?[:=#][\x20]?[\"'(<]?"
_BEFORE = rf"(?<![\p{{L}}_]){_LABEL_BEFORE}{_VALUE}"
_AFTER = rf"(?<![A-Za-z0-9@._+-]){_VALUE}[\x20]?\([\p{{L}}_]{{2,}}+\)"
_SPAN = "array<struct<kind:string,start:int,end:int>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether 13 to 19 digits pass the Luhn check."""
    size = F.length(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.ascii(F.substr(digits, size - place, F.lit(1))) - 48
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 1, twice).otherwise(digit)

    return F.when(size.between(13, 19), F.aggregate(
        F.sequence(F.lit(0), size - 1), F.lit(0), add) % 10 == 0).otherwise(False)


def base_spans(text: Column) -> Column:
    """Array of (kind, start, end) by kind in the order of KINDS, then by start."""
    text = F.coalesce(text, F.lit(""))
    found = {
        "email": find_where(F.contains(text, F.lit("@")), text, _EMAIL),
        "ip": F.filter(find_where(text.rlike(r"[0-9]\.[0-9]"), text, _IP),
                       lambda s: s["value"].rlike(_OCTETS)),
        "card": F.filter(find_where(text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"), text, _CARD),
                         lambda s: _luhn(_digits(s["value"]))),
        "phone": F.filter(find_where(text.rlike(r"\+[0-9]"), text, _PHONE),
                          lambda s: F.length(_digits(s["value"])).between(9, 15)),
    }
    return F.concat(*[_named(found[k], k) for k in KINDS])


def _named(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def key_spans(text: Column) -> Column:
    """Array of (kind, start, end) of access keys."""
    text = F.coalesce(text, F.lit(""))
    return _named(find_where(text.rlike(_KEY_START), text, _KEY), KEY)


def _labelled(docs: DataFrame, text: str) -> DataFrame:
    """(key, label, value, start, end, known) of every value with a label before or after it.

    Labels before a value end in a colon here, labels after it begin with one.
    """
    column = F.col(text)
    before = find_where(column.rlike(r"[\p{L}_][\x20]?[:=#][\x20]?[\"'(<]?[A-Za-z0-9+_]"), column, _BEFORE)
    after = find_where(column.rlike(r"[A-Za-z0-9_][\x20]?\([\p{L}_]{2,}+\)"), column, _AFTER)
    found = docs.select(_key(docs).alias("key"), F.explode(F.concat(
        F.transform(before, lambda s: F.struct(s.alias("span"), F.lit(True).alias("leads"))),
        F.transform(after, lambda s: F.struct(s.alias("span"), F.lit(False).alias("leads"))))).alias("m"))
    whole, leads = F.col("m.span.value"), F.col("m.leads")
    label = F.when(leads, F.concat(F.regexp_extract(whole, r"^[\p{L}_]+", 0), F.lit(":"))).otherwise(
        F.concat(F.lit(":"), F.regexp_extract(whole, r"\(([\p{L}_]+)\)$", 1)))
    value = F.when(leads, F.regexp_replace(whole, "^" + _LABEL_BEFORE, "")).otherwise(
        F.regexp_replace(whole, r"[\x20]?\([\p{L}_]+\)$", ""))
    spans = found.select("key", F.lower(label).alias("label"), value.alias("value"), leads.alias("leads"),
                         F.col("m.span.start").alias("from"), F.col("m.span.end").alias("to"))
    size = F.length("value")
    return spans.select(
        "key", "label", "value", F.when(F.col("leads"), F.col("to") - size).otherwise(F.col("from")).alias("start"),
        F.when(F.col("leads"), F.col("to")).otherwise(F.col("from") + size).alias("end"),
        (F.size(F.concat(base_spans(F.col("value")), key_spans(F.col("value")))) > 0).alias("known"))


def _key(docs: DataFrame) -> Column:
    """Rows with the same content share a key, and so their spans."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c in ("doc_id", "text")])


def discover(docs: DataFrame, text: str = "text") -> DataFrame:
    """(key, found): identifiers beside trusted labels, as spans for each text."""
    spark, root = docs.sparkSession, run_folder(docs.sparkSession, "personal-data")
    _labelled(docs, text).write.parquet(f"{root}/labelled")
    labelled = spark.read.parquet(f"{root}/labelled")
    graph = labelled.groupBy("label", "value").agg(F.max("known").alias("known"))
    clear = F.col("label").isin([f"{word}:" for word in SECRET_LABELS])
    trusted = graph.where(clear).select("label").distinct()
    size, turn = -1, 0
    while True:
        vouched = graph.join(trusted, "label", "left_semi").select("value").distinct()
        known = graph.join(vouched.withColumn("vouched", F.lit(True)), "value", "left").withColumn(
            "known", F.col("known") | F.col("vouched").isNotNull())
        scored = known.groupBy("label").agg(
            F.count_if("known").alias("good"), F.count(F.lit(1)).alias("all"))
        enough = (F.col("good") >= SUPPORT) & (F.col("good") >= TRUSTED * F.col("all"))
        scored.where(clear | enough).select("label").write.parquet(f"{root}/trusted/{turn}")
        trusted = spark.read.parquet(f"{root}/trusted/{turn}")
        if size == (size := trusted.count()):
            break
        turn += 1
    new = labelled.where(~F.col("known")).join(trusted, "label", "left_semi")
    return new.groupBy("key").agg(F.array_sort(F.collect_set(F.struct(
        F.lit(DISCOVERED).alias("kind"), "start", "end"))).alias("found"))


def find(docs: DataFrame, column: str = "personal_data") -> DataFrame:
    """Adds ``column``: all spans (kind, start, end), the fixed kinds first.

    Offsets count characters, ``end`` exclusive; a null text is empty.  A column of that
    name is replaced.
    """
    docs = docs.drop(column)
    found = discover(docs).select(F.col("key").alias("_key"), F.col("found").alias("_found"))
    keyed = docs.withColumn("_key", _key(docs))
    spans = F.concat(base_spans(F.col("text")), key_spans(F.col("text")), F.coalesce("_found", F.array().cast(_SPAN)))
    return keyed.join(found, "_key", "left").select(
        *[F.col(f"`{c}`") for c in docs.columns], spans.alias(column))


def mask(docs: DataFrame) -> DataFrame:
    """The documents with every identifier in ``text`` replaced by its kind in brackets.

    Of overlapping spans, the later one covers only what the earlier one left.
    """
    masked = replace_spans(F.coalesce("text", F.lit("")), F.col("_spans"))
    return find(docs, "_spans").withColumn(
        "text", F.when(F.size("_spans") > 0, masked).otherwise(F.col("text"))).drop("_spans")
