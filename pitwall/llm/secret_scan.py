"""Secrets in text: candidate strings, judged by a random forest.

A candidate is a long unbroken string with a digit in it, or any value assigned
to a credential's name.  Most are harmless (numbers, file names, words), so a
random forest trained on labelled findings removes the false positives.  It
sees the string's length, its character transitions, how much of it is made of words used elsewhere in the
text, whether it stands in a path, and the words next to it.
"""

from __future__ import annotations

import re

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import small_side, stored

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{16,}={0,2}")
CREDENTIAL_NAMES = re.compile(
    r"(?i)(?:token(?!i[sz])|secret(?!ar)|passw(?:or)?d|passphrase|pwd|api_?-?key|access_?-?key|auth(?!or(?!i[sz])|entic(?!at))|credential"
    r"|private_?-?key|bearer)")
# A whole name and the sign after it.  Each name is read once, so the time stays linear on very long ones.
NAMED = re.compile(r"""(?<![\w\-])([\w\-]++)["']?\]?[^\S\n]*+(?:=>|:=|=+|:)[^\S\n]*+""")
# The value is quoted, or goes on to the next white space or quote.
VALUE = re.compile(r"""(?i)(?:(?:bearer|basic)[^\S\n]+)?(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|(?!["'])([^\s"']+))""")
ASSIGNED = re.compile(r"""([A-Za-z_][\w\-]*)["']?\s*(?:=|:|=>)\s*["']?$""")
REPLACEMENT = "[SECRET]"
# About this many labelled findings train the forest.
TRAINING_FINDINGS = 50_000
THRESHOLD = 0.5

FEATURES = ["length", "digits", "upper", "hex", "kinds", "transitions", "distinct", "word_share", "in_path", "quoted",
            "assigned", "credential_name", "name_before", "number_before"]


def _credential_values(text: str) -> list[tuple[int, int]]:
    """Places of the values assigned to credential names; punctuation that ends a sentence or statement is not part of a bare value."""
    spans, at = [], 0
    while named := NAMED.search(text, at):
        at = named.end()
        m = VALUE.match(text, at) if CREDENTIAL_NAMES.search(named[1]) else None
        if m is None:
            continue
        at = m.end()
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:
            end = start + len(m[3].rstrip(".,;)]}"))
        if end > start:
            spans.append((start, end))
    return spans


def _spans(text: str, assigned: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Places of all candidates, in order; strings that overlap are one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted([*assigned, *(m.span() for m in CANDIDATE.finditer(text))]):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _features(text: str, start: int, end: int, vocabulary: set[str], credential: bool) -> list[float]:
    found = text[start:end]
    n = len(found)
    kind = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in found]
    before, after = text[max(0, start - 48):start], text[end:end + 8]
    runs = re.findall(r"[A-Za-z]{3,}", found)
    named = ASSIGNED.search(before)
    previous = before.split()[-1] if before.split() else ""
    return [float(n), kind.count("d") / n, kind.count("u") / n, sum(c in "0123456789abcdefABCDEF" for c in found) / n,
            float(len(set(kind))), sum(a != b for a, b in zip(kind, kind[1:])) / max(1, n - 1), len(set(found)) / min(n, 64),
            sum(len(r) for r in runs if r.lower() in vocabulary) / n,
            float(bool(re.search(r"[/\\.]$", before)) or after[:1] in ("/", "\\") or "/" in found[:-1].strip("/") and n > 40),
            float(before[-1:] in ("'", '"') and after[:1] in ("'", '"')), float(credential or named is not None),
            float(credential or bool(named and CREDENTIAL_NAMES.search(named[1]))), float(credential or bool(CREDENTIAL_NAMES.search(before))),
            float(any(c.isdigit() for c in previous))]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, length, secret, features) of every candidate; places count characters from 0.

    Null and empty texts have none.  Repeated strings are repeated findings.
    """

    def scan(batches):
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                rows, starts, secrets, features = [], [], [], []
                for row in range(len(part)):
                    text = part.column(1)[row].as_py()
                    assigned = _credential_values(text) if text else []
                    spans = _spans(text, assigned) if text else []
                    # A password is not a word of the text because it stands there itself.
                    ends = [0, *(place for span in assigned for place in span), len(text or "")]
                    others = " ".join(text[a:b] for a, b in zip(ends[::2], ends[1::2])) if spans else ""
                    vocabulary = {w.lower() for w in re.findall(r"\b[A-Za-z]{3,}\b", others)}
                    credentials = {start for start, _ in assigned}
                    for a, b in spans:
                        rows.append(row)
                        starts.append(a)
                        secrets.append(text[a:b])
                        features.append(_features(text, a, b, vocabulary, a in credentials))
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                    pa.array([len(s) for s in secrets], pa.int64()), pa.array(secrets, pa.string()),
                    pa.array(features, pa.list_(pa.float64()))], [id_col, "start", "length", "secret", "features"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        scan, f"`{id_col}` {kind}, start long, length long, secret string, features array<double>")


def label_by_assignment(findings: DataFrame) -> DataFrame:
    """Findings nobody has reviewed, with a ``label``.

    A quoted string assigned to a credential's name is a secret (1); a plain
    number, a string made of words or standing in a path, and a bare word of
    the text after a credential's name, is not (0).  Other findings get no
    label and are left out.
    """
    value = {name: F.col("features")[i] for i, name in enumerate(FEATURES)}
    secret = (value["quoted"] == 1) & (value["credential_name"] == 1) & (value["word_share"] < 0.5)
    harmless = (value["credential_name"] == 0) & ((value["digits"] == 1) | (value["word_share"] >= 0.5) | (value["in_path"] == 1))
    harmless |= (value["credential_name"] == 1) & (value["quoted"] == 0) & (value["word_share"] >= 0.5)
    return (findings.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label IS NOT NULL"))


def _vectors(df: DataFrame) -> DataFrame:
    columns = {f"_f{i}": F.col("features")[i] for i in range(len(FEATURES))}
    return VectorAssembler(inputCols=list(columns), outputCol="_vector").transform(df.withColumns(columns)).drop(*columns)


def training_sample(labelled: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(features, label, weight) of about TRAINING_FINDINGS labelled findings, drawn by a hash of document and place.

    Each label may fill half of the sample, and more where the other leaves
    room.  Weights make the drawn findings count for all of their label.
    """
    rows = labelled.select("features", F.col("label").cast("double").alias("label"), F.xxhash64(id_col, "start").alias("_place"))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = F.lit(1.0)
    for label, n in counts.items():
        room = max(TRAINING_FINDINGS / 2, TRAINING_FINDINGS - (sum(counts.values()) - n))
        share = F.when(F.col("label") == label, min(1.0, room / n)).otherwise(share)
    return (rows.withColumn("_share", share).where(F.pmod("_place", F.lit(1 << 30)) < F.col("_share") * (1 << 30))
            .select("features", "label", (1 / F.col("_share")).alias("weight")))


def fit(labelled: DataFrame, seed: int = 7, id_col: str = "doc_id") -> RandomForestClassificationModel | None:
    """A forest from labelled findings (id, start, features, label 0 or 1); None unless both labels occur."""
    drawn = stored(training_sample(labelled, id_col))
    if drawn.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="_vector", labelCol="label", weightCol="weight", numTrees=30, maxDepth=8, seed=seed)
    return forest.fit(_vectors(drawn))


def judge(findings: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``is_secret``.

    Without a model every candidate is kept with score 1, as nothing shows it to be harmless.
    """
    if model is None:
        return findings.withColumns({"score": F.lit(1.0), "is_secret": F.lit(True)})
    scored = model.transform(_vectors(findings)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*findings.columns, "score", (F.col("score") >= THRESHOLD).alias("is_secret"))


def scan(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every candidate of ``docs`` with the forest's verdict.

    ``labelled`` holds reviewed findings (id, start, features, label); without it the
    forest learns from ``label_by_assignment``.
    """
    findings = stored(find_candidates(docs, id_col, text_col))
    return judge(findings, fit(label_by_assignment(findings) if labelled is None else labelled, id_col=id_col))


def redact(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each finding that is a secret replaced by ``[SECRET]``; all other text and columns stay."""
    spans = small_side(stored(findings.where("is_secret").groupBy(F.col(id_col).alias("id"))
                              .agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"))))

    @F.pandas_udf("string")
    def replaced(texts, spans):
        out = []
        for text, places in zip(texts, spans):
            if text is not None:
                kept, at = [], 0
                for place in places:
                    kept += [text[at:place["start"]], REPLACEMENT]
                    at = place["start"] + place["length"]
                text = "".join([*kept, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    # The documents' own columns travel in one field, so none can clash with those of the findings.
    whole = docs.select(F.col(id_col).alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    clean = whole.join(spans, "id", "left_anti").select("doc.*")
    found = whole.join(spans, "id").select("doc.*", replaced(f"doc.{text_col}", "spans").alias("_replaced"))
    position = docs.columns.index(text_col)
    found = found.toDF(*[f"c{i}" for i in range(len(docs.columns))], "replaced")
    kept = [F.col("replaced" if i == position else f"c{i}").alias(c) for i, c in enumerate(docs.columns)]
    return found.select(kept).unionByName(clean)


def document_secrets(spark, root: str) -> DataFrame:
    """Every candidate secret in the documents, by digest, with the forest's score and verdict."""
    found = scan(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "start", "length", F.sha2("secret", 256).alias("secret_sha256"), "score", "is_secret")
