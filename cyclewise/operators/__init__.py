"""DataFrame-to-DataFrame operators of the remaining-life workflow."""
