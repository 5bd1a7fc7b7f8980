"""Apply client requests as they arrive, with the same result as in-order processing.

Each micro-batch is applied to the current client table, like a run of the batch job. The stream
and the batch job share the tables of deciding requests and request outcomes.
"""

from pyspark.sql import DataFrame

from loanbook.changes.requests import (
    DECIDING,
    OUTCOMES,
    validate_requests,
    apply_requests,
)
from loanbook.sources.book import Book
from loanbook.sources.store import Release, Store
from loanbook.streaming.runner import Stream

MERGE_KEYS = {"borrowers": "user_id", DECIDING: "user_id", OUTCOMES: "request_id"}
BORROWERS_SNAPSHOT_TABLE = "borrowers_of_book"


def stream_borrower_requests(
    stream: Stream, requests: DataFrame, book: Book
) -> DataFrame:
    """Merge ``requests`` into the store's ``borrowers`` and return that table.

    If the output store is separate from the book's, borrower changes since the last run are synced
    from the book first. ``request_outcomes`` records every outcome and any rejection reason.
    """
    store = stream.store
    if store.files.location != book.store.files.location:
        _sync_borrowers_from_book(store, book)

    def write_batch(batch: DataFrame, release: Release) -> None:
        user_ids = batch.select("user_id").distinct()
        updates = apply_requests(
            store.read("borrowers", among=user_ids),
            batch,
            (
                store.read(DECIDING, "user_id", among=user_ids)
                if store.has(DECIDING)
                else None
            ),
            store.read(OUTCOMES) if store.has(OUTCOMES) else None,
        )
        release.add_all(**dict(zip(MERGE_KEYS, updates, strict=True)))

    stream.run(validate_requests(requests), write_batch, MERGE_KEYS)
    return store.read("borrowers")


def _sync_borrowers_from_book(store: Store, book: Book) -> None:
    label = f"book-version-{book.store.version('borrowers')}"
    if not store.has(BORROWERS_SNAPSHOT_TABLE):
        store.publish(
            label,
            dict.fromkeys(["borrowers", BORROWERS_SNAPSHOT_TABLE], book.borrowers),
        )
    elif not store.find(label):
        with store.release(label) as release:
            release.add(
                "borrowers",
                book.borrowers.subtract(store.read(BORROWERS_SNAPSHOT_TABLE)),
            )
            release.replace(BORROWERS_SNAPSHOT_TABLE, book.borrowers)
