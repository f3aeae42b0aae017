"""Personal data in texts: patterned identifiers, and others found by the words that lead up to them.

Emails, addresses of machines, payment cards and phone numbers are found by their form. They are the seeds: the two words
before a seed, or the only one on its line, are a lexical pattern. Patterns and the tokens that follow them form a graph, which is scored in turns. A
pattern scores by the share of its tokens that are known to be personal, a token by the patterns it follows. Tokens
behind patterns with a high score and enough seeds are personal data too, whatever their form.

All of it runs as column expressions: a text is read once, and only its candidates go on.

Edge cases: a null text has no spans. Rows that repeat an id are searched one by one. Places are counted in code points
from 0, and the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.common import read_corpus, stored, text_key

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and the looks behind change no match; they keep endless tokens from costing quadratic time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Tokens that may be identifiers: four digits or more, in groups between single blanks or in one token.
DIGIT_GROUP = r"[(+]?[0-9][0-9()/.-]*+"
CANDIDATE = rf"(?<!\S)(?:{DIGIT_GROUP}(?:\x20{DIGIT_GROUP}(?![^\s,;:!?]))++[,;:!?]*+(?!\S)|\S*?[0-9]\S*+)"
CANDIDATE_DIGITS = 4
# Items that are gone through before their results are put away.
SCAN_BLOCK = 32
# Characters of a piece of text; a place in a text is looked up in its piece.
PIECE_CHARS = 512
# Characters before a token that are searched for the words that lead up to it.
CUE_CHARS = 64

# A pattern counts from this many different seeds and this score on; the graph is scored this many times.
MIN_SEEDS = 5
MIN_SCORE = 0.8
ROUNDS = 3


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def scan(items: Column, state: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through an array from the left; ``step(state, item)`` gives the next state and the item's result, of type ``kind``.

    Appending to an array copies it. So the state at the start of each block of items is found first, and results are
    then collected block by block: the time grows with the number of items, not with its square.
    """
    numbers = lambda found: F.sequence(F.lit(0), F.floor(F.greatest(F.size(found) - 1, F.lit(0)) / SCAN_BLOCK).cast("int"))
    cut = lambda found: F.transform(numbers(found), lambda number: F.slice(found, number * SCAN_BLOCK + 1, F.lit(SCAN_BLOCK)))

    def note_start(done: Column, block: Column) -> Column:
        starts = F.array_append(done["starts"], done["state"])
        return F.aggregate(block, done["state"], lambda now, item: step(now, item)[0], lambda after: F.struct(after.alias("state"), starts.alias("starts")))

    def add(done: Column, item: Column) -> Column:
        after, result = step(done["state"], item)
        return F.struct(after.alias("state"), F.array_append(done["results"], result).alias("results"))

    def results(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.struct(start.alias("state"), F.array().cast(f"array<{kind}>").alias("results")), add, lambda done: done["results"])

    def through(blocks: Column) -> Column:
        begin = F.struct(state.alias("state"), F.slice(F.array(state), 1, 0).alias("starts"))
        return F.flatten(F.zip_with(blocks, F.aggregate(blocks, begin, note_start, lambda done: done["starts"]), results))

    return once(once(items, cut), through)


def matches(text: Column, pattern: str) -> Column:
    """Non-overlapping matches with their places and the text before them: array of ``start, end, value, before``."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def add(done: Column, pair: Column) -> tuple[Column, Column]:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        before = F.right(F.concat(done["tail"], pair["gap"]), F.lit(CUE_CHARS))
        found = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before"))
        tail = F.right(F.concat(done["tail"], pair["gap"], pair["value"]), F.lit(CUE_CHARS))
        return F.struct(end.alias("at"), tail.alias("tail")), found

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"))
    return scan(pairs, start, "struct<start: int, end: int, value: string, before: string>", add)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def passes_luhn(value: Column) -> Column:
    """The card checksum: from the right, every second digit doubled (less 9 above 9), and the sum a multiple of ten."""
    places = F.split(F.reverse(digits(value)), "")

    def weight(digit: Column, place: Column) -> Column:
        double = digit.cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return double - F.when(double > 9, 9).otherwise(0)

    return F.aggregate(F.transform(places, weight), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


SPANS = "array<struct<start: int, kind: int, end: int, value: string, before: string>>"


def valid_matches(text: Column, pattern: str, kind: int, valid: Callable[[Column], Column]) -> Column:
    hits = F.filter(matches(text, pattern), lambda hit: valid(hit["value"]))
    return F.transform(hits, lambda hit: F.struct(hit["start"], F.lit(kind).alias("kind"), hit["end"], hit["value"], hit["before"]))


def count_kind(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda hit: hit["kind"] == kind)).cast("bigint")


def patterned(text: Column) -> Column:
    """All identifiers with a known form: array of ``start, kind`` (its place in ``KINDS``) ``, end, value, before``."""
    length = lambda value: F.length(digits(value))
    has_digit = text.rlike("[0-9]")
    rules = (
        (F.contains(text, F.lit("@")), EMAIL, lambda value: F.lit(True)),
        (has_digit & text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), IP, is_ip),
        (has_digit & text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), CARD, lambda value: length(value).between(12, 19) & passes_luhn(value)),
        (F.contains(text, F.lit("+")) & text.rlike(r"\+[0-9]"), PHONE, lambda value: length(value).between(9, 15)),
    )
    found = [
        F.when(possible, valid_matches(text, pattern, kind, valid)).otherwise(F.array().cast(SPANS))
        for kind, (possible, pattern, valid) in enumerate(rules)
    ]
    return F.array_sort(F.concat(*found))


def cue(before: Column) -> Column:
    """The last two words before a token, or the only one on its line, lower-cased and with all numbers alike."""
    words = F.regexp_extract(before, r"(?:(?:^|\s)(?=\S+[\x20\t]+\S)|(?:^|[\r\n])[\x20\t]*)(\S+(?:[\x20\t]+\S+)?)[\x20\t]*$", 1)
    return F.regexp_replace(F.lower(words), "[0-9]+", "0")


def apart_from(tokens: Column, base: Column) -> Column:
    """The ``tokens`` that overlap no span of ``base``, in order. Both are gone through once each way, sorted by place."""
    as_event = lambda hit, known: F.struct(hit["start"], F.lit(known).alias("known"), hit["end"], hit["value"], hit["before"], F.lit(True).alias("free"))
    events = F.sort_array(F.concat(F.transform(base, lambda hit: as_event(hit, 0)), F.transform(tokens, lambda hit: as_event(hit, 1))))
    kind = "struct<start: int, known: int, end: int, value: string, before: string, free: boolean>"

    def forward(covered: Column, hit: Column) -> tuple[Column, Column]:
        free = hit.withField("free", hit["start"] >= covered)
        return F.when(hit["known"] == 0, F.greatest(covered, hit["end"])).otherwise(covered), free

    def backward(next_start: Column, hit: Column) -> tuple[Column, Column]:
        free = hit.withField("free", hit["free"] & (hit["end"] <= next_start))
        return F.when(hit["known"] == 0, hit["start"]).otherwise(next_start), free

    judged = scan(F.reverse(scan(events, F.lit(0), kind, forward)), F.lit(2**31 - 1), kind, backward)
    free = F.filter(judged, lambda hit: (hit["known"] == 1) & hit["free"])
    return F.transform(F.reverse(free), lambda hit: F.struct(hit["start"], hit["end"], hit["value"], hit["before"]))


def scan_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, patterned identifiers (``base``) and other ``candidates`` of every document, without its text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(text_key(id_col, text_col).alias("doc"), text.alias("text"))
    found = read.select("doc", patterned(F.col("text")).alias("base"), F.when(F.col("text").rlike("[0-9]"), matches(F.col("text"), CANDIDATE)).alias("tokens"))
    enough = F.filter("tokens", lambda token: F.length(digits(token["value"])) >= CANDIDATE_DIGITS)
    return found.select("doc", "base", F.when(F.size("base") == 0, enough).otherwise(apart_from(enough, F.col("base"))).alias("candidates"))


def discover(scanned: DataFrame, min_seeds: int = MIN_SEEDS, min_score: float = MIN_SCORE, rounds: int = ROUNDS) -> DataFrame:
    """Further identifiers found by bootstrapping: ``doc, start, kind, end`` (the kind is that of the pattern's seeds)."""
    seeds = scanned.select(F.explode("base").alias("hit")).select(cue(F.col("hit.before")).alias("cue"), "hit.kind", F.xxhash64("hit.value").alias("token"))
    tokens = scanned.select("doc", F.explode("candidates").alias("hit")).select(
        "doc", "hit.start", "hit.end", cue(F.col("hit.before")).alias("cue"), F.xxhash64("hit.value").alias("token")
    )
    # Only patterns with enough different seeds of a kind can ever count, so the graph starts from those.
    known = seeds.where("cue <> ''").groupBy("cue", "kind").agg(F.count_distinct("token").alias("seeds"))
    possible = stored(known.where(F.col("seeds") >= min_seeds), "patterns")
    edges = stored(tokens.join(possible.select("cue", "kind", "seeds"), "cue"), "instances")
    links = edges.select("cue", "kind", "seeds", "token").distinct()
    scored = links.withColumn("token_score", F.lit(0.0))
    for _ in range(rounds):
        patterns = scored.groupBy("cue", "kind").agg(
            ((F.first("seeds") + F.sum("token_score")) / (F.first("seeds") + F.count("token"))).alias("pattern_score")
        )
        with_pattern = links.join(patterns, ["cue", "kind"])
        # A token is personal unless every pattern it follows is wrong about it.
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("pattern_score"), F.lit(1e-9)))))
        instances = with_pattern.groupBy("token", "kind").agg((1 - doubt).alias("token_score"))
        scored = stored(with_pattern.join(instances, ["token", "kind"]), "scores")
    sure = scored.where(F.col("pattern_score") >= min_score).select("cue", "kind").distinct()
    return edges.join(sure, ["cue", "kind"]).groupBy("doc", "start", "end").agg(F.min("kind").alias("kind")).select("doc", "start", "kind", "end")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` (id and version), ``base`` and all ``spans`` of every row: arrays of ``start, kind, end`` in order."""
    scanned = stored(scan_texts(docs, id_col, text_col), "identifiers")
    more = discover(scanned).groupBy("doc").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    base = F.transform("base", lambda hit: F.struct(hit["start"], hit["kind"], hit["end"]))
    return (
        scanned.select("doc", base.alias("base"))
        .join(more, "doc", "left")
        .select("doc", "base", F.array_sort(F.concat("base", F.coalesce("more", F.array().cast("array<struct<start: int, kind: int, end: int>>")))).alias("spans"))
    )


def written(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda hit: F.concat_ws(":", names[hit["kind"]], hit["start"], hit["end"])), ",")


def between(pieces: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, given in ``pieces`` of ``PIECE_CHARS`` characters each."""
    first, last = F.floor(start / PIECE_CHARS).cast("int"), F.floor(end / PIECE_CHARS).cast("int")
    piece = lambda number: F.coalesce(F.get(pieces, number), F.lit(""))
    inside = F.substring(piece(first), start % PIECE_CHARS + 1, end - start)
    whole = F.array_join(F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    across = F.concat(F.substring(piece(first), start % PIECE_CHARS + 1, F.lit(PIECE_CHARS)), whole, F.substring(piece(last), F.lit(1), end % PIECE_CHARS))
    return F.when(first == last, inside).otherwise(across)


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as ``[EMAIL]``; of overlapping spans, the first."""
    found = find_personal_data(docs, id_col, text_col).where(F.size("spans") > 0).select("doc", "spans").dropDuplicates(["doc"])
    rows = docs.select(F.struct("*").alias("row"), text_key(id_col, text_col).alias("doc")).join(found, "doc", "left")
    text = F.col("row").getField(text_col)
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    marks = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    # Behind the last span, the rest of the text is cut out like the text between spans, with no mark.
    end = F.struct(F.length(text).alias("start"), F.lit(-1).alias("kind"), F.length(text).alias("end"))

    def masked(pieces: Column) -> Column:
        def add(at: Column, hit: Column) -> tuple[Column, Column]:
            mark = F.coalesce(F.get(marks, hit["kind"]), F.lit(""))
            part = F.when(hit["start"] >= at, F.concat(between(pieces, at, hit["start"]), mark)).otherwise(F.lit(""))
            return F.when(hit["start"] >= at, hit["end"]).otherwise(at), part

        return F.array_join(scan(F.array_append("spans", end), F.lit(0), "string", add), "")

    clean = F.when(F.col("spans").isNull(), text).otherwise(once(pieces, masked))
    return rows.select(*[(clean if name == text_col else F.col("row").getField(name)).alias(name) for name in docs.columns])


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document of the corpus: counts by kind, and the places of all spans."""
    found = find_personal_data(read_corpus(spark, tables_dir))
    counts = [count_kind("base", kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select(F.col("doc.id").alias("doc_id"), *counts, F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))
