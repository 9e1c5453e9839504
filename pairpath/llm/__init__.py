"""Operations on text corpora for language-model training: cleaning, de-duplication, counting, mixing and sharding."""
