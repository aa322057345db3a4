"""Operations for preparing text corpora: deduplication, filtering, sharding, archives and packing."""
