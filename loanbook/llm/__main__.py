"""``python -m loanbook.llm`` runs a corpus job."""

from loanbook.cli import main
from loanbook.llm import jobs

JOBS = (
    jobs.document_languages,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.benchmark_leaks,
    jobs.pseudonymised_texts,
    jobs.license_findings,
    jobs.token_counts,
    jobs.source_mix,
    jobs.shuffled_shards,
    jobs.nearest_neighbours,
)

if __name__ == "__main__":
    main(sections={"Training corpus": {job.__name__: job for job in JOBS}})
