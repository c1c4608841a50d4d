"""Jobs that load, reconcile and maintain employee tables."""
