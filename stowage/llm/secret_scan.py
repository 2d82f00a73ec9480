"""Secret scanning, with a random forest that removes false positives.

A pattern finds candidates: private key blocks, keys with a known beginning, web
tokens, whatever is assigned to the name of a credential, and runs of at least
twelve key-like characters with a digit among them, with their dotted parts. Most are not secrets but numbers, identifiers or odd words. A
random forest tells them apart by the candidate's length, how often neighbouring
characters change class, how much of it dictionary words cover, the path of its
document, and the words beside it. It learns from labelled findings: those the
caller brings, or those that clear-cut rules can label, up to ``LABELLED``. Keys of
a known form are secrets in any case, unless words near them say that they are examples.

Everything runs as DataFrame expressions and Spark ML. The dictionary is the
corpus's own: its commonest words. A null or empty text has no findings, and a
null path counts as empty. Repeated rows are scanned each on their own. When the
labelled findings are all of one kind, every finding is taken to be of that
kind; without any, none is a secret.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.storage import free_name, number_rows, stage
from stowage.session import read_table

#: Private key blocks, keys that begin as a service's keys do, and JSON web tokens.
KNOWN_FORM = (
    r"(?=[-Aegrsx])(?:-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?s:.*?)-----END [A-Z ]*PRIVATE KEY-----|[^-]*+)"
    r"|(?<![A-Za-z0-9_+/-])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opsur]_[A-Za-z0-9]{36,}+|github_pat_\w{22,}+|glpat-[\w-]{20,}+"
    r"|xox[abeprs]-[\w-]{10,}+|AIza[\w-]{35}|[sr]k_live_[A-Za-z0-9]{16,}+|eyJ[\w-]{8,}+(?:\.[\w-]++){1,4})(?![A-Za-z0-9_+/-]))"
)
_NAMED = (
    r"(?i:password|passwd|passphrase|pwd|secret|token|credential|api.?key|access.?key|private.?key)"
    r"\w{0,12}[\"']?\s{0,2}[:=]"
)
# The single character before the value is tested first, as that rules out most places at once.
_ASSIGNED = r"(?<=%s)(?<=[:=]\s{0,2}%s)(?<=" + _NAMED + r"\s{0,2}%s)"
CANDIDATE = "|".join(
    [
        KNOWN_FORM,
        _ASSIGNED % ('"', '"', '"') + r'[^"\r\n]++(?=")',
        _ASSIGNED % ("'", "'", "'") + r"[^'\r\n]++(?=')",
        _ASSIGNED % (r"[:=\s]", "", "") + r"[^\s\"']++",
        r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+(?:\.[A-Za-z0-9_+/-]{12,}+)*+={0,2}",
    ]
)
#: Found in every text that holds a candidate, and quick to look for: it starts at characters that prose has few of.
TRACE = (
    r"[-AJ_:=0-9](?:(?<=-)(?=----BEGIN )|(?<=A)(?=KIA|SIA|Iza)|(?<=eyJ|gh[opsur]_|github_pat_|[sr]k_live_|glpat-|xox[abeprs]-)"
    r"|(?<=[:=])(?<=" + _NAMED + r")|(?<=[0-9])(?:(?<=[A-Za-z0-9_+/-]{6}[0-9])|(?=[A-Za-z0-9_+/-]{6})))"
)
#: Secrets of this length are replaced wherever they stand in a text, shorter ones only where they were found.
DISTINCTIVE = 12
#: Characters beside a candidate in which its neighbouring words are sought.
NEIGHBOURHOOD = 64
DICTIONARY_WORDS = 300
#: Findings the forest learns from at most.
LABELLED = 20_000
REDACTED = "[REDACTED]"

CREDENTIAL_NAMES = "password|passwd|pwd|secret|token|api|key|credential|auth|bearer|private"
PLACEHOLDERS = "example|sample|dummy|test|fake|mock|placeholder|fixture"

FEATURES = [
    "length", "digits", "capitals", "transitions", "coverage", "assigned", "quoted",
    "credential_before", "placeholder_near", "test_path", "path_depth", "known_form",
]


def common_words(docs: DataFrame, words: int = DICTIONARY_WORDS) -> list[str]:
    """The corpus's commonest words of at least three letters."""
    split = F.explode(F.split(F.lower("text"), r"[^\p{L}]+"))
    counted = docs.select(split.alias("word")).where("length(word) >= 3").groupBy("word").count()
    return [x.word for x in counted.orderBy(F.desc("count"), "word").limit(words).collect()]


def has_candidate() -> Column:
    """Whether ``text`` holds a candidate; false for null."""
    return F.coalesce(F.col("text").rlike(TRACE) & F.col("text").rlike(CANDIDATE), F.lit(False))


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: ``_row, doc_id, path, nth, value, before, after``."""
    matches = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    return (
        docs.where(has_candidate())
        .select("_row", "doc_id", "path", matches.alias("values"), F.split("text", CANDIDATE).alias("gaps"))
        .select(
            "_row",
            "doc_id",
            "path",
            F.posexplode(F.arrays_zip("values", F.col("gaps").alias("left"), F.slice("gaps", 2, F.size("gaps")).alias("right"))).alias("nth", "x"),
        )
        .where("x.values is not null")
        .select(
            "_row",
            "doc_id",
            "path",
            (F.col("nth") + 1).alias("nth"),
            F.col("x.values").alias("value"),
            F.substring("x.left", -NEIGHBOURHOOD, NEIGHBOURHOOD).alias("before"),
            F.substring("x.right", 1, NEIGHBOURHOOD).alias("after"),
        )
    )


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` with the columns of ``FEATURES``."""
    size = F.length("value")
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / size
    word_before = F.lower(F.regexp_extract("before", r"([\p{L}_-]{2,})[^\p{L}]*$", 1))
    known = "|".join(sorted(dictionary, key=len, reverse=True)) or r"(?!)"
    uncovered = F.length(F.regexp_replace(F.lower("value"), known, ""))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    path = F.lower(F.coalesce("path", F.lit("")))
    return findings.withColumns(
        {
            "length": size.cast("double"),
            "digits": share("[0-9]"),
            "capitals": share("[A-Z]"),
            "transitions": share("(?<=[0-9])(?=[^0-9])|(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])"),
            "coverage": 1 - uncovered / size,
            "assigned": flag(F.col("before").rlike(r"[:=]\s*[\"']?$")),
            "quoted": flag(F.col("after").rlike("^[\"']")),
            "credential_before": flag(word_before.rlike(CREDENTIAL_NAMES)),
            "placeholder_near": flag(F.lower(F.concat("before", F.lit(" "), "after")).rlike(PLACEHOLDERS)),
            "test_path": flag(path.rlike(PLACEHOLDERS)),
            "path_depth": F.regexp_count(path, F.lit("/")).cast("double"),
            "known_form": flag(F.col("value").rlike(f"^(?:{KNOWN_FORM})$")),
        }
    )


def doubtful() -> Column:
    """Whether a finding stands among words for examples."""
    return (F.col("placeholder_near") == 1) | (F.col("test_path") == 1)


def known_secret() -> Column:
    """Whether a finding's form alone tells that it is a secret."""
    return (F.col("known_form") == 1) & ~doubtful()


def clear_label() -> Column:
    """True or false where a finding's features leave no doubt, null elsewhere."""
    named = (F.col("credential_before") == 1) & (F.col("assigned") == 1)
    mixed = (F.col("digits") < 1) & (F.col("coverage") < 0.5)
    telling = (F.col("quoted") == 1) | (F.col("digits") > 0)
    # Keys stand in running text, too, so what looks like one there has no clear label.
    key_like = mixed & (F.col("transitions") >= 0.2)
    return (
        F.when(known_secret(), True)
        .when(F.col("known_form") == 1, None)
        .when(named & mixed & telling & ~doubtful(), True)
        .when(~named & ((F.col("digits") == 1) | (F.col("coverage") >= 0.6)), False)
        .when((F.col("credential_before") == 0) & (F.col("assigned") == 0) & ~key_like, False)
    )


def classify(findings: DataFrame, labelled: DataFrame, most: int = LABELLED) -> DataFrame:
    """``findings`` with ``probability`` and ``secret``, learned from ``labelled``.

    Both have the columns of ``FEATURES``; ``labelled`` has a boolean ``label``.
    """
    counts = {x.label: x["count"] for x in labelled.where("label is not null").groupBy("label").count().collect()}
    if len(counts) < 2:
        sure = F.lit(1.0 if counts.get(True) else 0.0)
        return findings.withColumn("probability", sure).withColumn("secret", (sure > 0.5) | known_secret())
    # Half of the sample for each label, spread over the corpus by hash.
    spread = F.pmod(F.xxhash64("value", "before"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("label"), most / 2 / counts[True]).otherwise(most / 2 / counts[False])
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features").transform
    sample = labelled.where(F.col("label").isNotNull() & (spread <= share)).select(
        F.col("label").cast("double").alias("label"), *FEATURES
    )
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=1).fit(assemble(sample.limit(2 * most)))
    judged = forest.transform(assemble(findings)).withColumn(
        "probability", vector_to_array("probability").getItem(1)
    )
    return judged.withColumn("secret", (F.col("probability") > 0.5) | known_secret()).drop("features", "rawPrediction", "prediction")


def scan(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Judged findings of ``docs``, which has ``_row, doc_id, path, text``."""
    findings = stage(with_features(find_candidates(docs), common_words(docs)), "secret-candidates")
    return classify(findings, findings.withColumn("label", clear_label()) if labelled is None else labelled)


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate of every document, with the forest's verdict.

    The value itself stays out of the report: its first four characters, its
    length and its digest are enough to find and compare it.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        F.monotonically_increasing_id().alias("_row"), "doc_id", F.col("source").alias("path"), "text"
    )
    return scan(docs).select(
        "doc_id",
        "nth",
        F.substring("value", 1, 4).alias("starts_with"),
        F.col("length").cast("int").alias("length"),
        F.sha2("value", 256).alias("value_sha256"),
        "probability",
        "secret",
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; no row is dropped."""
    suspect, secrets = free_name(docs, "_suspect"), free_name(docs, "_secrets")
    numbered, row = number_rows(docs.withColumn(suspect, has_candidate()), "numbered-documents")
    found = scan(numbered.select(F.col(row).alias("_row"), "doc_id", F.col("source").alias("path"), "text"))
    values = found.where("secret").groupBy(F.col("_row").alias(row)).agg(F.collect_set(F.struct("nth", "value")).alias(secrets))
    places = F.col(secrets)["nth"]

    def pieced(x: Column) -> Column:
        shown = lambda i: F.when(F.array_contains(places, i + 1), F.lit(REDACTED)).otherwise(F.coalesce(F.get(x["matches"], i), F.lit("")))
        return F.array_join(F.transform(x["gaps"], lambda gap, i: F.concat(gap, shown(i))), "")

    # As the element of an array the text is searched once, not once for each of its pieces.
    pieces = F.struct(F.split("text", CANDIDATE).alias("gaps"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("matches"))
    in_place = F.transform(F.array(pieces), pieced)[0]
    # longest first, as one secret may begin like another
    distinctive = F.filter(F.array_distinct(F.col(secrets)["value"]), lambda v: F.length(v) >= DISTINCTIVE)
    ordered = F.sort_array(F.transform(distinctive, lambda v: F.struct(F.length(v).alias("n"), v.alias("v"))), asc=False)
    clean = F.aggregate(ordered, in_place, lambda text, x: F.replace(text, x["v"], F.lit(REDACTED)))
    redacted = (
        numbered.where(F.col(suspect))
        .join(values, row, "left")
        .withColumn("text", F.when(F.col(secrets).isNull(), F.col("text")).otherwise(clean))
    )
    return numbered.where(~F.col(suspect)).select(docs.columns).union(redacted.select(docs.columns))
