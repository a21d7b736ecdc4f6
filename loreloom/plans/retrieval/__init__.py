"""Vector collections and retrieval-based batch question answering."""
