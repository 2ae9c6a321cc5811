"""What several corpus operators share: task plumbing, word arrays, cached tokenizers and order statistics."""
