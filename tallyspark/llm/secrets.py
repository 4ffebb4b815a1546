"""Find credentials in text by pattern, and random strings by statistical tests.

Everything is SQL on the text column: no document leaves its row. Strings that
could be encoded keys are tested for randomness in the encoding they seem to
have: chi-squared uniformity of the alphabet, runs about the alphabet's middle
and serial correlation. Names and paths keep to one case for long, which random
strings do not; those are told apart within the parts between signs. How high a string must score depends on what else the
corpus holds at its encoding and length, so that few of the strings reported
are false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Runs of at least the wanted length; a shorter run has no longer part.
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
CODED = "[A-Za-z0-9+/_-]{20,}"
#: Whole runs of `CODED` that could be keys; a string of one case is a word.
MIXED = f"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]*?(?:[0-9]|[a-z][A-Z])){CODED}"
KINDS = ("assign", "access", "hex", "random")

#: Encodings with the pattern of their strings, their alphabet and its kinds of letters; the first that fits holds.
ENCODINGS = (
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", "d" * 10 + "l" * 6),
    ("base32", "^[A-Z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567", "l" * 26 + "d" * 6),
    ("base64", "^.+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "u" * 26 + "l" * 26 + "d" * 10 + "--"),
)
FALSE_SHARE = 0.05
#: Levels of randomness at which a group of strings may be cut, in percent. Each loses as large a share of the real keys.
LEVELS = (1, 2, 3, 4)
#: One random string in a hundred keeps to one kind of letter by more standard deviations.
KEPT = 2.33
MARK = "[SECRET]"

_SPAN = "struct<start:int,kind:int,end:int,found:string>"


def _matches(docs: DataFrame) -> DataFrame:
    """All matches of each pattern, one array of strings each: `found1` to `found4`, in the order of `KINDS`."""
    find = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    coded = F.filter(find(CODED), lambda s: s.rlike("[0-9]|[a-z][A-Z]"))  # a string of one case is a word
    return docs.select("*", find(ASSIGN).alias("found1"), find(ACCESS).alias("found2"), find(HEX).alias("found3"), coded.alias("found4"))


def _placed(found: str, kind: int, pattern: str) -> Column:
    """The matches of one kind as spans in code points. Their places follow from the text between them."""
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"""
        case when size({found}) > 0 then aggregate(
            zip_with(slice(split(text, '{quoted}'), 1, size({found})), {found}, (gap, x) -> struct(length(gap) as gap, x)),
            struct(0 as at, cast(array() as array<{_SPAN}>) as spans),
            (s, m) -> struct(
                s.at + m.gap + length(m.x) as at,
                array_append(s.spans, struct(s.at + m.gap as start, {kind} as kind, s.at + m.gap + length(m.x) as end, m.x as found)) as spans),
            s -> s.spans)
        else cast(array() as array<{_SPAN}>) end""")


def _random_placed(accepted: str) -> Column:
    """The coded strings `x` of `tested` that are `accepted`, as spans.

    Each string's place follows from the text between the strings, so a string
    that is also part of another keeps its own place.
    """
    return F.expr(f"""
        case when exists(tested, x -> {accepted}) then aggregate(
            zip_with(split(text, '{MIXED}'), tested, (gap, x) -> struct(gap, x)),
            struct(0 as at, cast(array() as array<{_SPAN}>) as spans),
            (s, m) -> struct(
                s.at + length(m.gap) + coalesce(length(m.x.found), 0) as at,
                if(coalesce({accepted.replace("x.", "m.x.")}, false),
                   array_append(s.spans, struct(s.at + length(m.gap) as start, 4 as kind, s.at + length(m.gap) + length(m.x.found) as end, m.x.found as found)),
                   s.spans) as spans),
            s -> s.spans)
        else cast(array() as array<{_SPAN}>) end""")


def _tail(z: str) -> str:
    """SQL for the chance that a standard normal value exceeds `z`, never 0."""
    return f"greatest(1e-30D, 1 / (1 + exp(least(60D, 1.5976 * {z} + 0.07056 * pow({z}, 3)))))"


def _kept(kinds: str) -> tuple[float, float]:
    """How often neighbours in a random string are of one kind, and the variance that each pair adds to their number."""
    shares = [kinds.count(k) / len(kinds.replace("-", "")) for k in "uld"]
    same, thrice = (sum(p**n for p in shares) for n in (2, 3))
    return same, same * (1 - same) + 2 * (thrice - same * same)


def _tested(found: str) -> Column:
    """Each coded string as (found, code, band, p): its encoding, length band and randomness.

    `p` is near-uniform from 0 to 1 for strings drawn at random from the
    encoding's alphabet and near 0 for others. It is 0 for strings that keep to
    one kind of letter, as names and paths do.
    """
    code = " ".join(f"when s rlike '{pattern}' then {k}" for k, (_, pattern, _, _) in enumerate(ENCODINGS))
    alphabet = " ".join(f"when x.code = {k} then '{a}'" for k, (_, _, a, _) in enumerate(ENCODINGS))
    kinds = " ".join(f"when x.code = {k} then translate(x.s, x.a, '{kinds}')" for k, (*_, kinds) in enumerate(ENCODINGS))
    same, spread = (" ".join(f"when x.code = {k} then {_kept(kinds)[i]}D" for k, (*_, kinds) in enumerate(ENCODINGS)) for i in (0, 1))
    steps = (
        f"s -> struct(s as found, case {code} end as code)",
        f"x -> struct(x.found, x.code, if(x.code = 2, translate(x.found, '-_', '+/'), lower(x.found)) as s, case {alphabet} end as a)",
        f"x -> struct(x.found, x.code, x.s, x.a, case {kinds} end as kinds)",
        # Neighbours within the parts between signs, and those of them of one kind.
        """x -> struct(x.found, x.code, x.s, x.a, length(replace(x.kinds, '-', '')) - regexp_count(x.kinds, '[uld]+') as pairs,
               length(replace(x.kinds, '-', '')) - regexp_count(x.kinds, 'u+|l+|d+') as alike)""",
        f"x -> struct(x.found, x.code, x.s, x.a, (x.alike - x.pairs * case {same} end) / sqrt(greatest(1, x.pairs) * case {spread} end) as kept)",
        """x -> struct(x.found, x.code, x.kept, length(x.s) as n, length(x.a) as a,
               transform(split(x.s, ''), c -> instr(x.a, c) - 1) as v,
               aggregate(split(x.a, ''), 0D, (t, c) -> t + pow(length(x.s) - length(replace(x.s, c, '')), 2)) as squares)""",
        """x -> struct(x.found, x.code, x.kept, x.n, x.a - 1D as free, x.a * x.squares / x.n - x.n as chi,
               aggregate(sequence(1, x.n - 1), 0D, (t, i) -> t + if((x.v[i] * 2 >= x.a) = (x.v[i - 1] * 2 >= x.a), 0, 1)) as turns,
               aggregate(sequence(1, x.n - 1), 0D, (t, i) -> t + (x.v[i] - (x.a - 1) / 2D) * (x.v[i - 1] - (x.a - 1) / 2D)) * 12 / (x.a * x.a - 1) as serial)""",
        # Chi-squared by its cube root, which is near normal; the other two are sums of many small parts.
        """x -> struct(x.found, x.code, x.kept, x.n,
               (cbrt(x.chi / x.free) - 1 + 2 / (9 * x.free)) / sqrt(2 / (9 * x.free)) as uneven,
               abs(2 * x.turns - (x.n - 1)) / sqrt(x.n - 1) as runs, abs(x.serial) / sqrt(x.n - 1) as serial)""",
        f"x -> struct(x.found, x.code, x.kept, x.n, -ln({_tail('x.uneven')}) - ln(2 * {_tail('x.runs')}) - ln(2 * {_tail('x.serial')}) as l)",
        # Three independent tests in one, after Fisher.
        f"x -> struct(x.found, x.code, least(length(bin(x.n)), 9) as band, if(x.kept > {KEPT}, 0D, exp(-x.l) * (1 + x.l + x.l * x.l / 2)) as p)",
    )
    out = found
    for step in steps:
        out = f"transform({out}, {step})"
    return F.expr(out)


def random_levels(docs: DataFrame, false_share: float = FALSE_SHARE) -> dict[tuple[int, int], float]:
    """Lowest `p` to report, for each encoding and length band of the whole corpus.

    Random strings spread evenly over `p`, so twice those above one half are
    the random ones. At each level the rest of what lies above it is false;
    the lowest level with at most `false_share` of such strings holds. Short
    strings, which tell less, so need a higher level. Where no level has so few,
    the highest holds: whatever else the corpus has, at most one real key in
    twenty is missed. The result has a few dozen numbers whatever the corpus.
    """
    strings = _matches(docs.select("text")).where(F.size("found4") > 0).select(F.explode(_tested("found4")).alias("x"))
    counts = [F.count_if(F.col("x.p") >= k / 100).alias(f"above{k}") for k in (*LEVELS, 50)]
    out = {}
    for r in strings.groupBy("x.code", "x.band").agg(F.count(F.lit(1)).alias("n"), *counts).collect():
        random = min(r["n"], 2 * r["above50"])
        fits = [k for k in LEVELS if (1 - false_share) * r[f"above{k}"] <= random * (1 - k / 100)]
        out[r["code"], r["band"]] = min(fits, default=max(LEVELS)) / 100
    return out


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """`docs` and `spans`: (start, kind, end, found) by start, then kind; `kind` counts from 1 in `KINDS`.

    Starts and ends are code points, ends exclusive. Null texts have no spans.
    Random strings that touch a pattern's span are left out.
    """
    levels = random_levels(docs, false_share)
    level = " ".join(f"when x.code = {c} and x.band = {b} then {p}D" for (c, b), p in levels.items())
    accepted = f"x.p >= case {level} end" if level else "false"
    by_pattern = F.concat(F.filter(_placed("found1", 1, ASSIGN), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 6), _placed("found2", 2, ACCESS), _placed("found3", 3, HEX))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        _matches(rows)
        .withColumn("tested", F.when(F.size("found4") > 0, _tested("found4")))
        .select("doc", by_pattern.alias("sure"), _random_placed(accepted).alias("more"))
        .select("doc.*", F.expr("array_sort(concat(sure, filter(more, m -> not exists(sure, s -> s.start < m.end and m.start < s.end))))").alias("spans"))
    )


def redacted(docs: DataFrame) -> DataFrame:
    """`docs` with every secret in `text` replaced by a mark; nothing else changes and no row goes."""
    out = F.expr(f"""
        case when size(spans) > 0 then aggregate(
            spans,
            struct(0 as at, '' as out),
            (s, x) -> struct(
                greatest(s.at, x.end) as at,
                if(x.start < s.at, s.out, concat(s.out, substring(text, s.at + 1, x.start - s.at), '{MARK}')) as out),
            s -> concat(s.out, substring(text, s.at + 1)))
        else text end""")
    # A column of `docs` called spans gives way under a name that is longer than any other.
    own = "own_" + max(docs.columns, key=len)
    kept = [out.alias(c) if c == "text" else F.col(own).alias(c) if c == "spans" else F.col(c) for c in docs.columns]
    return find_secrets(docs.withColumnRenamed("spans", own)).select(*kept)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of their spans, and all spans as text."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        count(1).alias("n_assign"),
        count(2).alias("n_access"),
        count(3).alias("n_hex"),
        F.sha2(text(F.filter("spans", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
        text("spans").alias("spans"),
    )
