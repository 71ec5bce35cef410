"""Find credentials in texts: known formats, and tokens that look random.

Known formats are found by pattern.  Other secrets are long tokens that look as if their
symbols were drawn at random.  Each long token is read in the narrowest encoding that fits it
(hexadecimal, base 32, lower-case base 36 or base 64) and put through three tests of randomness:

* chi-squared: are all symbols of the alphabet used equally often?
* runs: do symbols of the upper and lower half alternate as by chance?
* serial correlation: are neighbouring symbols unrelated?

The smallest p-value, corrected for three tests, is the token's score: ordinary text scores
low.  How low depends on its length and encoding, so every document also gives a decoy: some of
its own words run together into a token, or a long number.  The share of decoys above a score
tells how many ordinary tokens to expect there.  For each encoding and band of lengths, tokens
are reported from the lowest score on above which at most ``ORDINARY_SHARE`` of them are
expected to be ordinary.  Where a corpus has too few decoys to tell, none are.

Everything is built from column functions.  The rule needs only a histogram of scores per
encoding and length band, whose size does not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"[0-9a-f]{24,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
KINDS = ("assign", "access", "hex", "random")

ORDINARY_SHARE = 0.05
MIN_ASSIGNED = 6
SHORTEST = 16
LENGTH_BAND = 8
BANDS = 5
HISTOGRAM_STEPS = 20
LEAST_LOG_P = -15.0

# Pattern and symbols of each encoding, narrowest first.
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)


def _matches(text: Column, pattern: str) -> Column:
    """Start (code points), end and text of each match, from the pieces between the matches."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    none = F.lit(None).cast("array<struct<start:int,end:int,hit:string>>")
    walked = F.reduce(
        F.filter(found, lambda m: m["hit"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.coalesce(none, F.array().cast(
            "array<struct<start:int,end:int,hit:string>>")).alias("spans")),
        lambda acc, m: F.struct(
            (acc["at"] + F.length(m["gap"]) + F.length(m["hit"])).alias("at"),
            F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(m["gap"])).alias("start"),
                (acc["at"] + F.length(m["gap"]) + F.length(m["hit"])).alias("end"),
                m["hit"].alias("hit")))).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(F.array().cast("array<struct<start:int,end:int,hit:string>>"))


def _two_sided(z: Column) -> Column:
    """P(|Z| >= |z|) of a standard normal, by a rational approximation good to 1.5e-7."""
    x = F.abs(z) / F.sqrt(F.lit(2.0))
    t = 1 / (1 + 0.3275911 * x)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return poly * F.exp(-x * x)


def _chi_squared_tail(x: Column, freedom: Column) -> Column:
    """P(X >= x) of a chi-squared variable, by the cube-root normal approximation."""
    spread = 2 / (9 * freedom)
    z = (F.pow(x / freedom, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)
    return F.when(z > 0, _two_sided(z) / 2).otherwise(1 - _two_sided(z) / 2)


def _scored(tokens: Column) -> Column:
    """Per token: start, end, group (encoding and length band) and log10 p-value under uniform random symbols.

    Each step is an array of its own, so what belongs to a token is computed once, not once per symbol.
    """
    def read(t: Column) -> Column:
        encoding = F.coalesce(*[F.when(t["hit"].rlike(pattern), F.lit(i)) for i, (pattern, _) in enumerate(ENCODINGS)])
        return F.struct(t["start"].alias("start"), t["end"].alias("end"), F.length(t["hit"]).alias("n"),
                        F.translate(t["hit"], "-_", "+/").alias("hit"), encoding.alias("encoding"))

    def spelled(t: Column) -> Column:
        alphabet = F.element_at(F.array(*[F.lit(chars) for _, chars in ENCODINGS]), t["encoding"] + 1)
        return F.struct(*[t[name].alias(name) for name in ("start", "end", "n", "hit", "encoding")],
                        alphabet.alias("alphabet"), F.length(alphabet).alias("size"))

    def counted(t: Column) -> Column:
        uses = F.transform(F.split(t["alphabet"], ""), lambda c: t["n"] - F.length(F.replace(t["hit"], c, F.lit(""))))
        squares = F.reduce(uses, F.lit(0.0), lambda total, n: total + n * n.cast("double"))
        places = F.transform(F.split(t["hit"], ""), lambda c: (F.instr(t["alphabet"], c) - 0.5) / t["size"])
        return F.struct(*[t[name].alias(name) for name in ("start", "end", "n", "encoding", "size")],
                        (squares * t["size"] / t["n"] - t["n"]).alias("chi"), places.alias("u"))

    def walked(t: Column) -> Column:
        none = F.struct(F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("upper"), F.lit(1.0).alias("runs"), F.lit(0.0).alias("serial"))
        walk = F.reduce(t["u"], none, lambda a, u: F.struct(
            u.alias("last"), (a["upper"] + F.when(u > 0.5, 1.0).otherwise(0.0)).alias("upper"),
            (a["runs"] + F.when((a["last"] > 0.5) != (u > 0.5), 1.0).otherwise(0.0)).alias("runs"),
            (a["serial"] + F.coalesce((a["last"] - 0.5) * (u - 0.5), F.lit(0.0))).alias("serial")))
        return F.struct(*[t[name].alias(name) for name in ("start", "end", "n", "encoding", "size", "chi")], walk.alias("walk"))

    def tested(t: Column) -> Column:
        upper = t["walk"]["upper"]
        both = 2 * upper * (t["n"] - upper)
        runs_sd = F.sqrt(both * (both - t["n"]) / (F.pow(t["n"], F.lit(2.0)) * (t["n"] - 1)))
        runs_p = F.when(runs_sd > 0, _two_sided((t["walk"]["runs"] - both / t["n"] - 1) / runs_sd)).otherwise(0.0)
        serial_p = _two_sided(12 * t["walk"]["serial"] / F.sqrt(t["n"] - 1))
        p = F.least(F.lit(1.0), 3 * F.least(_chi_squared_tail(t["chi"], t["size"] - 1), runs_p, serial_p))
        band = F.least(F.floor((t["n"] - SHORTEST) / LENGTH_BAND), F.lit(BANDS - 1))
        return F.struct(t["start"].alias("start"), t["end"].alias("end"), (t["encoding"] * BANDS + band).cast("int").alias("group"),
                        F.greatest(F.log10(F.greatest(p, F.lit(1e-300))), F.lit(LEAST_LOG_P)).alias("log_p"))

    steps = tokens
    for step in (read, spelled, counted, walked, tested):
        steps = F.transform(steps, step)
    return steps


def _decoy(text: Column) -> Column:
    """An ordinary token made of words somewhere in the text, or of digits; an empty array if there are too few words.

    Names in mixed case end in a number, such as a year: this makes them look more random.

    It has the shortest length of its band, at which ordinary text looks most random.
    """
    choice = F.xxhash64(text)
    length = SHORTEST + LENGTH_BAND * F.pmod(choice, F.lit(BANDS)).cast("int")
    style = F.pmod(F.shiftright(choice, 8), F.lit(5))
    room = F.greatest(F.length(text) - 4 * length, F.lit(1))
    piece = F.regexp_replace(F.substring(text, F.pmod(F.shiftright(choice, 16), room).cast("int") + 1, 4 * length), TOKEN, " ")
    words = F.trim(F.regexp_replace(piece, "[^A-Za-z0-9]+", " "))
    joined = (F.when(style == 0, F.replace(F.initcap(words), F.lit(" "), F.lit("")))
              .when(style == 1, F.replace(F.lower(words), F.lit(" "), F.lit("")))
              .when(style == 2, F.replace(F.upper(words), F.lit(" "), F.lit("")))
              .when(style == 3, F.replace(F.initcap(words), F.lit(" "), F.lit("-")))
              .otherwise(F.translate(F.sha2(text, 256), "abcdef", "012345")))
    number = F.when(style.isin(0, 3), F.lpad(F.pmod(choice, F.lit(10_007)).cast("string"), 4, "0")).otherwise("")
    token = F.concat(F.substring(joined, F.lit(1), length - F.length(number)), number)
    return F.filter(F.array(F.struct(F.lit(0).alias("start"), length.alias("end"), token.alias("hit"))),
                    lambda t: F.length(t["hit"]) == t["end"])


def _limits(scored: DataFrame) -> DataFrame:
    """One row with a map: per group, the log10 p-value above which tokens are reported."""
    step = F.floor(F.col("token.log_p") * HISTOGRAM_STEPS)
    bars = (scored.groupBy("token.group", step.alias("step"))
            .agg(F.count_if(~F.col("decoy")).alias("tokens"), F.count_if("decoy").alias("decoys")))
    group = Window.partitionBy("group")
    above = group.orderBy(F.desc("step"))
    ordinary = F.sum("tokens").over(group) * (F.sum("decoys").over(above) + 1) / (F.sum("decoys").over(group) + 1)
    kept = bars.withColumn("ordinary", ordinary).withColumn("reported", F.sum("tokens").over(above)).where(
        F.col("ordinary") <= ORDINARY_SHARE * F.col("reported"))
    limits = kept.groupBy("group").agg((F.min("step") / HISTOGRAM_STEPS).alias("limit"))
    return limits.agg(F.map_from_entries(F.collect_list(F.struct("group", "limit"))).alias("limits"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ``found``, the secrets in order of start.

    ``found`` holds structs of start, rank, kind and end, in code points with the end
    exclusive; rank is the position of the kind in ``KINDS``.  ``random`` spans are
    added only where they overlap no span of a known format.  A null or empty text has
    none.  Ids may repeat or be null; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def known(spans: Column, rank: int) -> Column:
        return F.transform(spans, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(KINDS[rank]).alias("kind"), m["end"].alias("end")))

    assigned = F.filter(_matches(text, ASSIGNED), lambda m: F.length(
        F.regexp_extract(m["hit"], ASSIGNED, 2)) >= MIN_ASSIGNED)
    base = docs.select("doc_id", F.array_sort(F.concat(
        known(assigned, 0), known(_matches(text, ACCESS_KEY), 1), known(_matches(text, HEX_KEY), 2))).alias("base"),
        _matches(text, TOKEN).alias("tokens"))
    others = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    tested = base.select("doc_id", "base", _scored(others).alias("tokens"))
    scored = (tested.select(F.explode("tokens").alias("token"), F.lit(False).alias("decoy"))
              .unionByName(docs.select(F.explode(_scored(_decoy(text))).alias("token"), F.lit(True).alias("decoy"))))
    limits = _limits(scored)
    random = F.filter("tokens", lambda t: t["log_p"] >= F.col("limits")[t["group"]])
    return (tested.select("doc_id", "base", "tokens", limits.scalar().alias("limits"))
            .select("doc_id", F.array_sort(F.concat("base", known(random, 3))).alias("found")))


def describe_spans(found: Column) -> Column:
    """The spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
