"""A trigram language model for scoring documents, stored as sharded Elias-Fano tries."""
