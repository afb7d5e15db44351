"""Table definitions for a text corpus."""

from logmill.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id long, text string, lang string, source string, n_chars long",
    ("doc_id",),
)
LABELS = Table("labels", "doc_id long, quality int, toxic int", ("doc_id",))
BENCHMARK = Table("benchmark", "item_id long, text string", ("item_id",))
EMBEDDINGS = Table("embeddings", "vec_id long, embedding array<double>", ("vec_id",))
PAGES = Table("pages", "page_id long, url string, html string", ("page_id",))
