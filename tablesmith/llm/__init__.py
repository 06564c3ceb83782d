"""Operations on text corpora for model training: scoring, deduplication, decontamination, counting,
mixing, extraction and archives. Each module holds one operator; ``queries`` applies them to tables."""
