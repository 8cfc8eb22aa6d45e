"""Operations of a training-data pipeline: scoring, filtering, deduplicating, mixing, packing and sharding documents."""
