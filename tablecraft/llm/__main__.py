"""Run a predefined corpus query with ``python -m tablecraft.llm <query> <folder>``."""

from tablecraft.cli import build_parser, main
from tablecraft.llm import queries

COMMANDS = {
    "toxicity": queries.toxicity_scores,
    "host-quality": queries.host_quality_rules,
    "line-dedup": queries.cross_site_line_dedup,
    "near-duplicates": queries.simhash_near_duplicates,
    "contamination": queries.benchmark_contamination,
    "personal-data": queries.personal_data_spans,
    "secrets": queries.secret_spans,
    "likelihood": queries.lattice_likelihood,
    "packing": queries.power_of_two_packing,
    "shards": queries.training_order_shards,
}

if __name__ == "__main__":
    main(parser=build_parser("python -m tablecraft.llm", COMMANDS))
