"""Definitions of the corpus tables in a dataset folder."""

from tarn.sources.dataset import Table

DOCUMENTS = Table(
    "documents",
    ("doc_id",),
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", ("doc_id",), "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", ("item_id",), "item_id bigint, text string")
PAGES = Table("pages", ("page_id",), "page_id bigint, url string, html string")
EMBEDDINGS = Table(
    "embeddings", ("vec_id",), "vec_id bigint, embedding array<float>, label int"
)
