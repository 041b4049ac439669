r"""Language identification by compression.

A text compresses best with a dictionary of its own language.  For each language,
short pieces of labelled documents make up a raw-content zstandard dictionary.  A
text is encoded with each of them, and the language with the smallest result wins.
The result is marked as rejected where the runner-up comes close.

Texts are reduced to lower-case words first, so that capitals, digits and
punctuation, which say little about the language, do not decide.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
BREAKS = re.compile(r"[\W\d_]+")
PIECES, PIECE_CHARS = 128, 1000
MARGIN = 0.01
FAST, THOROUGH = 6, 19
# Bytes that are encoded together: in a longer run, a text's own words would do as well as a dictionary.
BLOCK = 4096


def plain(text: str) -> bytes:
    """The words of a text in lower case, with a space around each."""
    return f" {BREAKS.sub(' ', text.lower()).strip()} ".encode()


def learn_languages(labelled: DataFrame, pieces: int = PIECES, chars: int = PIECE_CHARS) -> dict[str, bytes]:
    """A dictionary for each language of (doc_id, text, lang), the language with most documents first.

    It holds the first ``chars`` characters of up to ``pieces`` documents, chosen
    by a hash of doc_id, so it stays small however large the table is.  Rows
    without a language or without a letter are passed over.
    """
    order = F.xxhash64("doc_id", "text")
    sample = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .groupBy("lang", F.pmod(order, F.lit(pieces)).alias("piece"))
              .agg(F.min_by(F.substring("text", 1, chars), order).alias("text"), F.count("*").alias("docs")))
    rows = sample.groupBy("lang").agg(F.sum("docs").alias("docs"), F.sort_array(F.collect_list("text")).alias("texts")).collect()
    return {r["lang"]: b"".join(map(plain, r["texts"])) for r in sorted(rows, key=lambda r: (-r["docs"], r["lang"]))}


class Classifier:
    """One compressor for each language."""

    def __init__(self, languages: dict[str, bytes]) -> None:
        self.names = np.array(list(languages), object)
        self.fast, self.thorough = (self.compressors(languages.values(), level) for level in (FAST, THOROUGH))

    @staticmethod
    def compressors(samples, level: int) -> list[zstandard.ZstdCompressor]:
        made = []
        for sample in samples:
            known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            made.append(zstandard.ZstdCompressor(level=level, dict_data=known, write_content_size=False, write_dict_id=False))
        return made

    def sizes(self, text: str, margin: float) -> np.ndarray:
        """Bytes of the encoded text for each language, encoded more thoroughly if the fast way is not decisive."""
        words = plain(text)
        blocks = [words[i:i + BLOCK] for i in range(0, len(words), BLOCK)]
        sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in self.fast])
        return sizes if lead(sizes) >= margin else np.array([sum(len(c.compress(b)) for b in blocks) for c in self.thorough])


def lead(sizes: np.ndarray) -> float:
    """By how much the smallest size is below the next one, as a share of that one."""
    if len(sizes) < 2:
        return 1.0
    best, second = np.partition(sizes, 1)[:2]
    return float(1 - best / second)


def language(text: Column | str, languages: dict[str, bytes], margin: float = MARGIN) -> Column:
    """Struct (lang_pred, score, rejected) of each whole text.

    ``score`` is 1 where no other language comes close and falls to an equal share
    where all encode the text in as many bytes; the language learned from most
    documents wins ties.  ``rejected`` says that the lead is under ``margin``.  A
    text that is null or has no letter, or any text if nothing was learned, is
    ``und`` with score 0 and rejected.
    """
    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        classifier, found = Classifier(languages), []
        for text in texts:
            if not languages or text is None or not any(map(str.isalpha, text)):
                found.append((UNKNOWN, 0.0, True))
                continue
            sizes = classifier.sizes(text, margin)
            best = int(sizes.argmin())
            found.append((classifier.names[best], 1 / np.exp2(np.maximum(sizes[best] - sizes, -60.0)).sum(), lead(sizes) < margin))
        return pd.DataFrame(found, columns=["lang_pred", "score", "rejected"])

    return classify(text)


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the rest.

    The checksum of doc_id decides which documents are held out.  ``lang`` serves
    for learning alone.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    languages = learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language("text", languages).alias("found")).select(
        "doc_id", "held_out", "found.*")
