"""Feature builders and training-set preparation composed from the operators."""
