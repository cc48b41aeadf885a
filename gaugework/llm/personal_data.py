"""Personal data in texts: fixed formats, and looser finds that boosted trees choose from.

Mail addresses, network addresses, payment cards and international phone numbers have formats strict
enough to take every match that passes its check.  Much else has none: a local phone number looks like
an order number, a password like a build number.  For these, generators propose every span that might be
meant, overlapping ones too.  Gradient-boosted trees judge each by its form and by the words beside it.
A span counts from the lowest score on at which, among held-out examples, enough of the spans were personal.

The trees are fitted on short made-up examples (``example_spans``), or on a caller's own, and then written
out as one column expression.  So a table of any size is searched in a single pass: no text leaves its row,
nothing is shuffled, and no Python runs on the executors.

Edge cases: a null text is empty and an empty text has no spans.  Positions count code points.  Repeated
rows are searched alike.  An empty table gives an empty result.  Columns other than those asked for are
left out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Each format with a pattern that a text must contain to be searched at all.  Quantifiers with a plus
# behind them never give back what they took, so that long runs of digits or letters cost no more than short ones.
MAIL_NAME = "[A-Za-z0-9._%+-]"
FORMATS = {
    "email": ("@", rf"(?:\G|(?<!{MAIL_NAME})){MAIL_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"),
    "card": ("[0-9][ -]?[0-9]", r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}
GENERATORS = {
    "contact": (r"(?i)\bdot\b", r"(?i)[a-z0-9._-]++ ?[(\[]?\bat\b[)\]]? ?[a-z0-9-]++(?: ?[(\[]?\bdot\b[)\]]? ?[a-z0-9-]++)++"),
    "number": ("[0-9]", r"[0-9(](?<![0-9A-Za-z.+-].)[0-9 ().-]{4,24}[0-9](?![0-9A-Za-z])"),
    "secret": ("[0-9]", r"[A-Za-z0-9_/+-](?<![A-Za-z0-9_/+-]{2})[A-Za-z0-9_/+-]{11,}+"),
}
KINDS = [*FORMATS, *GENERATORS]
OCTETS = r"^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"

# Words before a span, in the same sentence, that speak for a person's data, for a secret, or for an ordinary number.
CUES = {
    "person": r"\b(phone|call|mobile|tel|fax|telefon|ssn|social security|passport|born|birth|account|iban|card|visa|licence|mail|write|reach|contact)\b",
    "secret": r"(token|secret|passw(or)?d|pwd|api.?key|credential|bearer)",
    "ordinary": r"\b(order|invoice|version|build|isbn|commit|page|part|item|ticket|release|sha|digest|flight|total|between|from|model)\b",
}
SAME_SENTENCE = r"(?:[^.!?\n]|\.(?! \w))*$"
CHUNK = 256
SPAN = "array<struct<start:int,end:int,kind:int>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _totals(numbers: Column, start: Column) -> Column:
    """``start`` and the running totals from it, one more than there are ``numbers``."""
    return F.aggregate(numbers, F.array(start), lambda seen, n: F.concat(seen, F.array(F.element_at(seen, -1) + n)))


def running_totals(numbers: Column) -> Column:
    """Each number plus all before it.  Appending copies a list, so long lists are added up in chunks."""
    def whole(chunks: Column) -> Column:
        sums = F.transform(chunks, lambda c: F.aggregate(c, F.lit(0), lambda a, b: a + b))
        return _bound(_totals(sums, F.lit(0)), lambda before: F.flatten(F.transform(
            chunks, lambda c, i: F.slice(_totals(c, F.get(before, i)), 2, CHUNK))))

    firsts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(CHUNK))
    return _bound(F.transform(firsts, lambda i: F.slice(numbers, i, CHUNK)), whole)


def matches(text: Column, needs: str, pattern: str) -> Column:
    """All matches from left to right: ``said``, its ``start`` and ``end``, and the text ``before`` and ``after`` it."""
    def placed(found: Column) -> Column:
        said, gaps = found["said"], found["gaps"]
        steps = F.transform(said, lambda s, i: F.char_length(s) + F.char_length(F.get(gaps, i)))
        return _bound(running_totals(steps), lambda ends: F.transform(said, lambda s, i: F.struct(
            s.alias("said"), (F.get(ends, i) - F.char_length(s)).alias("start"), F.get(ends, i).alias("end"),
            F.lower(F.right(F.get(gaps, i), F.lit(24))).alias("before"), F.lower(F.left(F.get(gaps, i + 1), F.lit(8))).alias("after"))))

    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("said"), F.split(text, pattern).alias("gaps"))
    nothing = F.array().cast("array<struct<said:string,start:int,end:int,before:string,after:string>>")
    return F.when(text.rlike(needs), _bound(both, placed)).otherwise(nothing)


def _digits(said: Column) -> Column:
    return F.regexp_replace(said, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.greatest(F.char_length(digits), F.lit(1)))
    return F.coalesce(F.aggregate(places, F.lit(0), lambda total, i: total + worth(i)) % 10 == 0, F.lit(False))


def _is_valid(kind: str, said: Column) -> Column:
    n = F.char_length(_digits(said))
    return {"email": F.lit(True), "ip": said.rlike(OCTETS), "card": n.between(14, 19) & passes_luhn(_digits(said)),
            "phone": n.between(10, 15)}[kind]


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"], m["end"], F.lit(KINDS.index(kind)).alias("kind"))).cast(SPAN)


def features(kind: Column, said: Column, before: Column, after: Column) -> list[Column]:
    """What the trees see of a span: its generator and form, then the words and marks beside it."""
    digits = _digits(said)
    letters = F.regexp_replace(said, "[^A-Za-z]", "")
    n = F.char_length(said)
    yes_no = [said.rlike("^[0-9a-f]+$"), said.rlike("[A-Z]") & said.rlike("[a-z]"), said.rlike(r"[(\[]"),
              F.char_length(digits).between(12, 19) & passes_luhn(digits),
              *[before.rlike(cue + SAME_SENTENCE) for cue in CUES.values()], before.rlike("[\"'=:#] ?$"), after.rlike("^[\"']")]
    return [x.cast("double") for x in (
        kind, n, F.char_length(digits), F.char_length(letters), n - F.char_length(digits) - F.char_length(letters),
        F.size(F.split(said, "[0-9]+")), *[F.when(x, 1).otherwise(0) for x in yes_no])]


# Forms of made-up spans (9: a digit, h: a hexadecimal one, A: a capital or digit, other characters as they are)
# with words that come before them where they are personal, and where they are not.
EXAMPLES = {
    "contact": (["jo.h at mailhost dot example", "info99 (at) firm dot example", "kim[at]office[dot]example"],
                ["write to ", "my mail is ", "reach us: ", "contact "],
                ["", "please ", "you can ", "in the morning "]),
    "number": (["999-9999", "(999) 999-9999", "999-99-9999", "99 99 99 99 99", "99.99.9999", "9999 9999 9999", "999999999", "9999999999"],
               ["call me on ", "phone: ", "my ssn is ", "passport no. ", "born ", "bank account ", "tel. ", "mobile "],
               ["order ", "invoice no. ", "version ", "isbn ", "item ", "page ", "flight ", "", "there were ", "in the years ", "a total of "]),
    "secret": (["hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh", "hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh", "AAAAAAAAAAAAAAAAAAAA", "sk-AAAAAAAAAAAAAAAAAAAAAAAA"],
               ["token = \"", "password: ", "api_key=", "client secret: ", "Bearer ", "pwd='"],
               ["commit ", "sha ", "build ", "part number ", "", "see image ", "digest: ", "the "]),
}


def _pick(options: Sequence[str], draw: Column) -> Column:
    return F.get(F.array(*map(F.lit, options)), F.pmod(draw, F.lit(len(options))).cast("int"))


def example_spans(spark: SparkSession, n: int = 6000, seed: int = 11) -> DataFrame:
    """``n`` made-up spans: ``kind`` (generator), ``said``, ``before``, ``after`` and whether each is ``personal``."""
    def draw(what: str) -> Column:
        return F.xxhash64(F.col("id"), F.lit(what), F.lit(seed))

    def filled(form: Column) -> Column:
        def letter(c: Column, i: Column) -> Column:
            at = F.pmod(F.xxhash64(F.col("id"), i, F.lit(seed)), F.lit(1 << 20))
            return (F.when(c == "9", (at % 10).cast("string")).when(c == "h", F.lower(F.hex(at % 16)))
                    .when(c == "A", F.char(F.when(at % 3 == 0, 48 + at % 10).otherwise(65 + at % 26))).otherwise(c))
        return F.array_join(F.transform(F.split(form, ""), letter), "")

    rows = spark.range(n).withColumn("personal", F.pmod(draw("label"), F.lit(2)) == 0)
    parts = []
    for i, (kind, (forms, personal, ordinary)) in enumerate(EXAMPLES.items()):
        before = F.when(F.col("personal"), _pick(personal, draw("cue"))).otherwise(_pick(ordinary, draw("cue")))
        parts.append(rows.where(F.col("id") % len(EXAMPLES) == i).select(
            "id", F.lit(KINDS.index(kind)).alias("kind"), filled(_pick(forms, draw("form"))).alias("said"),
            F.lower(F.concat(_pick(["and then ", "the ", ". ", "\n"], draw("start")), before)).alias("before"),
            _pick([" ", ".", ", ", "\""], draw("end")).alias("after"), "personal"))
    return reduce(DataFrame.unionAll, parts)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as nested (feature, threshold, left, right) tuples, and the least score for each generator."""

    trees: tuple
    least: dict[str, float]

    def score(self, seen: Column) -> Column:
        """Sum of the trees' votes on an array of ``features``; above zero means more likely personal."""
        def vote(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(F.get(seen, F.lit(feature)) <= threshold, vote(left)).otherwise(vote(right))
        return F.round(reduce(Column.__add__, map(vote, self.trees)), 6)  # or sums of equal votes would differ


def fit_span_model(examples: DataFrame, precision: float = 0.98, rounds: int = 8, depth: int = 4) -> SpanModel:
    """Trees fitted on three quarters of the ``examples``, with thresholds set on the rest.

    The threshold of a generator is the lowest score from which on at least the share ``precision`` of
    its held-out spans is personal; without any such score the generator's spans never count.
    """
    listed = examples.select("kind", "personal", F.array(*features(*map(F.col, ("kind", "said", "before", "after")))).alias("seen"),
                             (F.pmod(F.xxhash64("said", "before"), F.lit(4)) == 0).alias("held")).coalesce(1).cache()
    n = len(features(*map(F.lit, ("", "", "", ""))))
    fitting = listed.where("not held").select(F.col("personal").cast("double").alias("label"), *[F.get("seen", F.lit(i)).alias(f"f{i}") for i in range(n)])
    vectors = VectorAssembler(inputCols=[f"f{i}" for i in range(n)], outputCol="features").transform(fitting)
    fitted = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=1).fit(vectors)

    def tuples(node, weight: float):
        if node.getClass().getSimpleName() == "LeafNode":
            return float(node.prediction()) * weight
        split = node.split()
        return split.featureIndex(), split.threshold(), tuples(node.leftChild(), weight), tuples(node.rightChild(), weight)

    trees = tuple(tuples(tree._java_obj.rootNode(), weight) for tree, weight in zip(fitted.trees, fitted.treeWeights))
    scored = listed.where("held").select("kind", "personal", SpanModel(trees, {}).score(F.col("seen")).alias("score"))
    above = Window.partitionBy("kind").orderBy(F.col("score").desc())
    rows = (scored.withColumn("right", F.avg(F.col("personal").cast("double")).over(above)).where(F.col("right") >= precision)
            .groupBy("kind").agg(F.min("score")).collect())
    listed.unpersist()
    return SpanModel(trees, {KINDS[kind]: score for kind, score in rows})


def personal_spans(docs: DataFrame, model: SpanModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``spans``: ``start``, ``end`` and ``kind`` (a place in ``KINDS``), sorted by start, then kind."""
    text = F.coalesce("text", F.lit(""))

    def checked(kind: str, rule: tuple[str, str]) -> Column:
        return _spans(F.filter(matches(text, *rule), lambda m: _is_valid(kind, m["said"])), kind)

    def judged(kind: str, rule: tuple[str, str]) -> Column:
        def personal(m: Column) -> Column:
            seen = F.array(*features(F.lit(KINDS.index(kind)), m["said"], m["before"], m["after"]))
            fits = reduce(Column.__or__, [_is_valid(k, m["said"]) for k in ("ip", "card")])
            return ~fits & m["said"].rlike("[0-9]|(?i)dot") & _bound(seen, lambda s: model.score(s) >= model.least[kind])
        return _spans(F.filter(matches(text, *rule), personal), kind)

    fixed = [checked(kind, rule) for kind, rule in FORMATS.items()]
    loose = [judged(kind, rule) for kind, rule in GENERATORS.items() if kind in model.least]
    spans = F.array_sort(F.concat(*fixed, *loose), lambda a, b: F.when(
        F.struct(a["start"], a["kind"], a["end"]) < F.struct(b["start"], b["kind"], b["end"]), -1).otherwise(1))
    return docs.select(*keep, spans.alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans are replaced as one."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def cover(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.when(s["start"] >= done["at"], F.concat(done["out"], gap, F.get(names, s["kind"]))).otherwise(done["out"]).alias("out"),
                        F.greatest(done["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(spans, start, cover, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))


def span_digests(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Per document: how often each fixed format occurs, a digest of those places, and all spans as text."""
    def listed(spans: Column) -> Column:
        name = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    found = personal_spans(docs, model).select("doc_id", F.explode(F.array("spans")).alias("spans"))
    fixed = F.filter("spans", lambda s: s["kind"] < len(FORMATS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(FORMATS)]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
