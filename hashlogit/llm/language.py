"""Language of web pages: text likelihood fused with markup, address and host evidence.

Each kind of evidence gives a log-likelihood or log-prior for every language; their
sum, normalised, is the posterior. Host priors are counts per host, smoothed towards
those of the host's domain, and these towards the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlogit.llm.grams import gram_buckets
from hashlogit.llm.tables import extended, portions, staged
from hashlogit.session import read_table

GRAM_SIZES, BITS = (2, 3), 14
#: The text model learns from at most this many labelled documents, the first by hash.
MAX_LABELLED = 20_000
#: Characters of one text repeat each other, so its log-likelihood counts at most like this many n-grams.
TEXT_GRAMS = 60
#: How often a declared language and an address suffix are taken to be right.
MARKUP_TRUST, SUFFIX_TRUST = 0.9, 0.7
#: Pages a level's prior is worth when it smooths the level below.
PRIOR_PAGES = 10
MIN_POSTERIOR = 0.5
#: A text is in none of the known languages if its n-grams are this much less likely (natural log, on average)
#: than those of labelled texts. Known languages stay above 2.6, unrelated ones lie beyond 4.
FOREIGN = 3.5
#: Columns with what a page says about its language besides its text, and columns with the result.
EVIDENCE, FOUND = ("declared", "suffix", "host", "domain"), ("language", "posterior", "text_language")
#: Address suffixes that point to one language.
SUFFIX_LANGUAGES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en", "ie": "en"}


class TextModel:
    """Naive Bayes over hashed byte n-grams: ``table[bucket, language]`` holds log rates."""

    def __init__(self, languages: list[str], table: np.ndarray):
        self.languages, self.table = languages, table
        self.typical = (np.exp(table) * table).sum(0)

    def score(self, text: str | None) -> np.ndarray:
        """Log-likelihood of each language; zeros for a text without letters or in none of them."""
        if not text or not any(map(str.isalpha, text[:64])) and not any(map(str.isalpha, text)):
            return np.zeros(len(self.languages))
        means, grams = self._means(text)
        if self._foreign(means):
            # numbers, addresses and keys are unlikely in every language, so only words decide
            words = " ".join(w for w in text.split() if w.strip(".,;:!?()\"'«»¿¡-").isalpha())
            if words and self._foreign(self._means(words)[0]):
                return np.zeros(len(self.languages))
        return means * min(grams, TEXT_GRAMS)

    def _means(self, text: str) -> tuple[np.ndarray, int]:
        """Mean log-likelihood of the text's n-grams in each language, and their number."""
        buckets = gram_buckets(text, GRAM_SIZES, BITS)
        return np.bincount(buckets, minlength=1 << BITS) @ self.table / len(buckets), len(buckets)

    def _foreign(self, means: np.ndarray) -> bool:
        return bool((means < self.typical - FOREIGN).all())


def fit_text_model(labelled: DataFrame) -> TextModel:
    """Count the n-grams of ``labelled(text, lang)`` by language, each task adding up its rows first.

    Rows with a null or empty language are ignored; languages come in code point order.
    """
    labelled = labelled.where("lang <> ''").select("text", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                found = np.bincount(gram_buckets(text.as_py(), GRAM_SIZES, BITS), minlength=1 << BITS)
                counts[lang] = counts.get(lang, 0) + found
        for lang, found in counts.items():
            seen = np.flatnonzero(found)
            yield pa.record_batch({"lang": pa.array([lang] * len(seen), pa.string()), "bucket": seen, "n": found[seen]})

    counted = labelled.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counted["lang"].to_pylist()))
    table = np.full((1 << BITS, len(languages)), 0.5)
    column = np.array([languages.index(x) for x in counted["lang"].to_pylist()], int)
    table[counted["bucket"].to_numpy(), column] += counted["n"].to_numpy()
    return TextModel(languages, np.log(table / table.sum(0)))


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Add ``language, posterior, text_language`` to ``pages``, replacing columns of those names.

    ``pages`` needs ``text, declared, suffix, host, domain``; each may be null, which
    leaves that evidence out. A declared language or suffix language the model does not
    know counts as absent. Two passes: the text and markup evidence of every page is
    summed by host, domain and corpus (partial sums first, so a host with a third of
    all pages is no hot key), then each page adds its host's smoothed prior without
    its own share. Ties go to the first language in code point order. A page without
    any evidence gets the corpus' most frequent language with its share as posterior;
    with an empty model the language is null.
    """
    pages = pages.drop("language", "posterior", "text_language")
    return _fused(pages.select(F.struct(*pages.columns).alias("page"), *EVIDENCE), model).select("page.*", *FOUND)


def _fused(packed: DataFrame, model: TextModel) -> DataFrame:
    """``page, language, posterior, text_language`` of ``packed(page, *EVIDENCE)``, where ``page`` holds a ``text``.

    Packed into one column, those of the table cannot clash with the columns made here.
    """
    names = model.languages
    if not names:
        return packed.selectExpr("page", "cast(null as string) language", "cast(null as double) posterior", "cast(null as string) text_language")

    def text_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            scores = [model.score(t.as_py()) for t in batch["page"].field("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.list_(pa.float64()))], [*batch.schema.names, "_evidence"])

    scored = packed.mapInArrow(text_scores, extended(packed, "_evidence array<double>"))
    likely = F.array(*[
        F.get("_evidence", F.lit(k)) + _trusted(F.col("declared"), name, names, MARKUP_TRUST) + _trusted(F.col("suffix"), name, names, SUFFIX_TRUST)
        for k, name in enumerate(names)
    ])
    scored = staged(
        scored.withColumn("text_language", F.when(F.array_max("_evidence") > F.array_min("_evidence"), _best(F.col("_evidence"), names)))
        .withColumn("_evidence", likely).withColumn("_own", _normalised(F.col("_evidence"), len(names))),
        "language",
    )
    sums = [F.sum(F.get("_own", F.lit(k))).alias(f"n{k}") for k in range(len(names))]
    together = lambda name: F.array(*[f"n{k}" for k in range(len(names))]).alias(name)
    hosts = scored.where("host is not null").groupBy("host", "domain").agg(*sums).select(F.col("host").alias("_host"), F.col("domain").alias("_in"), together("_host_n"))
    domains = scored.where("domain is not null").groupBy("domain").agg(*sums).select(F.col("domain").alias("_domain"), together("_domain_n"))
    everything = scored.agg(*sums).select(together("n")).first()["n"]
    total = sum(x or 0 for x in everything)
    shares = F.array(*[F.lit(((x or 0) + 1) / (total + len(names))) for x in everything])
    joined = (
        scored.join(hosts, (F.col("host") == F.col("_host")) & F.col("domain").eqNullSafe(F.col("_in")), "left")
        .join(domains, F.col("domain") == F.col("_domain"), "left")
    )

    def smoothed(counts: str, above: Column) -> Column:
        others = F.zip_with(F.col(counts), "_own", lambda n, own: F.greatest(n - own, F.lit(0.0)))
        size = F.aggregate(others, F.lit(0.0), lambda z, x: z + x) + PRIOR_PAGES
        return F.coalesce(F.zip_with(others, above, lambda n, p: (n + PRIOR_PAGES * p) / size), above)

    prior = joined.withColumn("_prior", smoothed("_domain_n", shares)).withColumn("_prior", smoothed("_host_n", F.col("_prior")))
    fused = prior.withColumn("_all", _normalised(F.zip_with("_evidence", "_prior", lambda e, p: e + F.log(p)), len(names)))
    return fused.select("page", _best(F.col("_all"), names).alias("language"), F.array_max("_all").alias("posterior"), "text_language")


def _trusted(said: Column, name: str, names: list[str], trust: float) -> Column:
    """Log-likelihood of what a page says about itself, if it is in language ``name``."""
    other = (1 - trust) / max(1, len(names) - 1)
    return F.when(said == name, float(np.log(trust))).when(said.isin(names), float(np.log(max(other, 1e-9)))).otherwise(0.0)


def _normalised(logs: Column, size: int) -> Column:
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda z, y: z + y))


def _best(values: Column, names: list[str]) -> Column:
    return F.get(F.array(*map(F.lit, names)), F.array_position(values, F.array_max(values)).cast("int") - 1)


def page_evidence(pages: DataFrame) -> DataFrame:
    """Add ``text, declared, host, domain, suffix`` to ``pages(url, html)``.

    The text is the page without scripts, styles, comments and tags. ``declared`` is the
    main part of the ``lang`` attribute of the html element. The host is taken from the
    URL; its domain is the last two labels and its suffix stands for a language.
    """
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    host = F.nullif(F.lower(F.regexp_extract("url", r"\A[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    declared = F.nullif(F.lower(F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)), F.lit(""))
    suffix = F.element_at(F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair]), F.substring_index("host", ".", -1))
    return (
        pages.withColumns({"text": text, "declared": declared, "host": host})
        .withColumns({"domain": F.substring_index("host", ".", -2), "suffix": suffix})
    )


def train_text_model(docs: DataFrame) -> TextModel:
    """Fit on the ``lang`` labels of at most ``MAX_LABELLED`` documents, the first by a hash of their id."""
    chosen = docs.where("lang <> ''").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED).distinct()
    return fit_text_model(docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id"))


def identify_page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every page, with its posterior and what the text alone says."""
    pages = page_evidence(read_table(spark, root, "pages")).drop("html")
    found = identify_languages(pages, train_text_model(read_table(spark, root, "documents")))
    return found.select("page_id", "host", "declared", "language", "posterior", "text_language")


def keep_identified(docs: DataFrame, model: TextModel) -> DataFrame:
    """Drop documents without a recognisable language: no letters, words unlike those of all known languages, or a
    posterior below ``MIN_POSTERIOR``.

    ``lang`` is the language a document declares and ``source`` serves as its host.
    """
    evidence = F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"), F.lit(None).cast("string").alias("domain")
    found = _fused(docs.select(F.struct(*docs.columns).alias("page"), *evidence), model)
    return found.where(F.col("text_language").isNotNull() & (F.col("posterior") >= MIN_POSTERIOR)).select("page.*")
