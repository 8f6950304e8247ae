"""Find secrets in texts: known formats, and strings that pass for random.

Known formats are matched by pattern.  In addition, every long run of key
characters that holds a digit goes through a battery of randomness tests for
the alphabet it seems to be written in: a chi-squared test of even symbol use,
a runs test and a serial-correlation test.  Keys and tokens are random, so they
pass; words, numbers and identifiers do not.  Short strings give weak tests, so
the bar is set per band of lengths, over all strings of the data, by the
Benjamini-Hochberg procedure: among the strings turned down, at most a share
``FDR`` are expected to be keys.

Only column functions are used.  Positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import read_documents, stored

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Strings to test for randomness: whole runs of key characters with a digit.
KEY_LIKE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
#: Share of keys allowed among the strings that are turned down.
FDR = 0.01
#: Bins of -log10(p), ten to the unit, in which p-values are counted.
BINS = 200
#: Matches whose lengths are summed together when positions are worked out.
BLOCK = 256
SPAN = "array<struct<start:long,kind:int,end:long,hit:string>>"
REDACTED = "[REDACTED]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _total(items: Column) -> Column:
    return F.aggregate(items, F.lit(0).cast("long"), lambda a, x: a + x)


def _uses(string: Column, symbol: Column) -> Column:
    """How often one character stands in ``string``, in one built-in pass over it."""
    return (F.length(string) - F.length(F.replace(string, symbol, F.lit("")))).cast("long")


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches as structs of start, kind, end and string.

    Positions follow from what lies between the matches.  Lengths are summed by
    blocks first, so that a text with very many matches stays cheap.
    """
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"),
                     F.split(text, pattern, -1).alias("gaps"))

    def measured(x: Column) -> Column:
        steps = F.transform(x["hits"], lambda hit, i: (F.length(hit) + F.length(F.get(x["gaps"], i))).cast("long"))
        return F.struct(x["hits"].alias("hits"), steps.alias("steps"))

    def blocked(x: Column) -> Column:
        count = F.floor(F.size(x["hits"]) / BLOCK).cast("int")
        sums = F.transform(F.sequence(F.lit(0), count), lambda b: _total(F.slice(x["steps"], b * BLOCK + 1, BLOCK)))
        return F.struct(x["hits"].alias("hits"), x["steps"].alias("steps"), sums.alias("sums"))

    def summed(x: Column) -> Column:
        before = F.transform(x["sums"], lambda _, b: _total(F.slice(x["sums"], F.lit(1), b)))
        return F.struct(x["hits"].alias("hits"), x["steps"].alias("steps"), before.alias("before"))

    def placed(x: Column) -> Column:
        def place(hit: Column, i: Column) -> Column:
            block = F.floor(i / BLOCK).cast("int")
            end = F.get(x["before"], block) + _total(F.slice(x["steps"], block * BLOCK + 1, i % BLOCK + 1))
            return F.struct((end - F.length(hit)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), hit.alias("hit"))
        return F.transform(x["hits"], place)

    found = _let(_let(_let(_let(parts, measured), blocked), summed), placed)
    return F.when(text.rlike(pattern), found.cast(SPAN)).otherwise(F.array().cast(SPAN))


def known_secrets(text: Column) -> Column:
    """Spans of the known formats, by start, then kind."""
    assigned = F.filter(_spans(text, ASSIGNED, 0), lambda x: F.length(F.regexp_extract(x["hit"], ASSIGNED, 2)) >= 6)
    return F.array_sort(F.concat(assigned, _spans(text, ACCESS_KEY, 1), _spans(text, HEX, 2)))


def _normal_tail(z: Column) -> Column:
    """Upper tail of the normal distribution by its logistic approximation (error below 0.0002)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(600.0))))


def randomness(string: Column) -> Column:
    """The battery's p-value for one string: the smallest of three, times three.

    Below five characters a symbol, the chi-squared test counts four equal
    parts of the alphabet instead of its symbols.
    """
    digits, lower, upper = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    alphabet = (F.when(string.rlike("^[0-9a-f]+$"), digits + "abcdef").when(string.rlike("^[0-9A-F]+$"), digits + "ABCDEF")
                .when(string.rlike("^[0-9a-z]+$"), digits + lower).when(string.rlike("^[0-9A-Z]+$"), digits + upper)
                .otherwise(upper + lower + digits + "+/"))

    def coded(x: Column) -> Column:
        plain = F.translate(x["string"], "-_", "+/")
        return F.struct(plain.alias("plain"), F.split(x["alphabet"], "").alias("alphabet"), F.length(plain).cast("double").alias("n"),
                        F.transform(F.split(plain, ""), lambda c: F.instr(x["alphabet"], c) - 1).alias("codes"),
                        F.length(x["alphabet"]).cast("double").alias("symbols"))

    def tested(x: Column) -> Column:
        n, symbols = x["n"], x["symbols"]
        groups = F.when(n >= 5 * symbols, symbols).otherwise(4.0)
        each = F.transform(x["alphabet"], lambda c: _uses(x["plain"], c))
        uses = _let(each, lambda e: F.transform(F.sequence(F.lit(1), symbols.cast("int"), (symbols / groups).cast("int")),
                                                lambda first: _total(F.slice(e, first, (symbols / groups).cast("int")))))
        freedom = groups - 1
        chi = _total(F.transform(uses, lambda u: u * u)) * groups / n - n
        spread = 2 / (9 * freedom)
        uneven = (F.pow(F.greatest(chi, F.lit(0.0)) / freedom, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)
        pairs = F.zip_with(F.slice(x["codes"], F.lit(1), n.cast("int") - 1), F.slice(x["codes"], F.lit(2), n.cast("int") - 1),
                           lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] * 2 >= symbols) != (p["b"] * 2 >= symbols)))
        runs = F.abs(changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        middle = (symbols - 1) / 2
        products = F.aggregate(pairs, F.lit(0.0), lambda t, p: t + (p["a"] - middle) * (p["b"] - middle))
        serial = F.abs(products) / ((symbols * symbols - 1) / 12 * F.sqrt(n - 1))
        return F.least(3 * F.least(_normal_tail(uneven), 2 * _normal_tail(runs), 2 * _normal_tail(serial)), F.lit(1.0))

    return _let(_let(F.struct(string.alias("string"), alphabet.alias("alphabet")), coded), tested)


def _key_like(text: Column) -> Column:
    """Strings to judge, each with its span, length band and bin of its p-value."""
    return F.transform(_spans(text, KEY_LIKE, 3), lambda x: F.struct(
        x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"), x["hit"].alias("hit"),
        F.floor(F.log2((x["end"] - x["start"]).cast("double"))).cast("int").alias("band"),
        F.least(F.floor(-10 * F.log10(F.greatest(randomness(x["hit"]), F.lit(1e-30)))), F.lit(BINS)).cast("int").alias("bin")))


def _bars(tested: DataFrame) -> Column:
    """Per length band, the lowest bin that is turned down, as a map of a few dozen entries."""
    counts = tested.select(F.explode("_tested").alias("x")).groupBy("x.band", "x.bin").count().collect()
    bars: dict[int, int] = {}
    for band in {row["band"] for row in counts}:
        own = {row["bin"]: row["count"] for row in counts if row["band"] == band}
        total, rank = sum(own.values()), 0
        for p in sorted(own, reverse=True):
            rank += own[p]
            if 10 ** (-p / 10) <= FDR * rank / total:
                bars[band] = p
    if not bars:
        return F.create_map().cast("map<int,int>")
    return F.create_map(*[F.lit(v) for band in sorted(bars) for v in (band, bars[band])])


def _judged(tested: Column, bars: Column) -> Column:
    kept = F.filter(tested, lambda x: x["bin"] < F.coalesce(F.element_at(bars, x["band"]), F.lit(BINS + 1)))
    return F.transform(kept, lambda x: F.struct(x["start"], x["kind"], x["end"], x["hit"])).cast(SPAN)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each text: ``doc_id, known, spans``.

    Both hold structs of ``start, kind, end, hit`` by start, then kind, where
    kind counts along ``KINDS``; ``spans`` adds the strings that pass for
    random to the known formats.  Null and empty texts have none.  Each row is
    judged by itself, so repeated rows and ids need no care.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    tested = stored(docs.select("doc_id", known_secrets(text).alias("known"), _key_like(text).alias("_tested")), "secret-spans")
    random = _judged(F.col("_tested"), _bars(tested))
    return tested.select("doc_id", "known", F.array_sort(F.concat("known", random)).alias("spans"))


def _without(text: Column, spans: Column) -> Column:
    """``text`` with every one of ``spans``, sorted by start, replaced; overlapping ones are replaced as one.

    A block of spans first cuts out its part of the text, so that a text with
    very many spans isn't walked from its start for each.
    """
    def reached(ends: Column) -> Column:
        return F.coalesce(F.array_max(ends), F.lit(0).cast("long"))

    def between(part: Column, start: Column, end: Column) -> Column:
        return F.substring(part, start.cast("int") + 1, F.greatest(end - start, F.lit(0)).cast("int"))

    def cut(x: Column) -> Column:
        def block(b: Column) -> Column:
            own, before = F.slice(x["spans"], b * BLOCK + 1, BLOCK), reached(F.slice(x["ends"], F.lit(1), b * BLOCK))
            return _let(F.struct(own.alias("spans"), before.alias("before"), F.transform(own, lambda s: s["end"]).alias("ends"),
                                 between(text, before, F.element_at(own, -1)["start"]).alias("part")), pieces)

        def pieces(y: Column) -> Column:
            def piece(span: Column, i: Column) -> Column:
                last = F.greatest(y["before"], reached(F.slice(y["ends"], F.lit(1), i)))
                gap = between(y["part"], last - y["before"], span["start"] - y["before"])
                return F.when(span["start"] >= last, F.concat(gap, F.lit(REDACTED))).otherwise("")
            return F.array_join(F.transform(y["spans"], piece), "")

        blocks = F.sequence(F.lit(0), F.floor((F.size(x["spans"]) - 1) / BLOCK).cast("int"))
        rest = F.substring(text, reached(x["ends"]).cast("int") + 1, 2**31 - 1)
        return F.concat(F.array_join(F.transform(blocks, block), ""), rest)

    return F.when(F.size(spans) > 0, _let(F.struct(spans.alias("spans"), F.transform(spans, lambda s: s["end"]).alias("ends")), cut)).otherwise(text)


def redacted_documents(docs: DataFrame) -> DataFrame:
    """All documents with every secret's characters replaced by ``[REDACTED]``; columns are those of ``docs``.

    Null and empty texts stay as they are, and repeated rows and ids stay rows
    of their own.  The judged strings are stored beside the documents, so each
    text goes through the tests once.
    """
    text = F.col("_row.text")
    tested = stored(docs.select(F.struct(*docs.columns).alias("_row"), known_secrets(F.col("text")).alias("_known"),
                                _key_like(F.col("text")).alias("_tested")), "secret-texts")
    marked = tested.withColumn("_spans", F.array_sort(F.concat("_known", _judged(F.col("_tested"), _bars(tested)))))
    clean = _without(text, F.col("_spans"))
    return marked.select(*[(clean if c == "text" else F.col("_row")[c]).alias(c) for c in docs.columns])


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts by known format, and all spans as ``kind:start:end`` lists."""
    found = find_secrets(read_documents(spark, data_dir))

    def count(kind: int) -> Column:
        return F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", count(0), count(1), count(2), F.sha2(_written(F.col("known")), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
