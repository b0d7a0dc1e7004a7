"""DataFrame -> DataFrame operators of the extract, lookup, reconcile and publish stages."""
