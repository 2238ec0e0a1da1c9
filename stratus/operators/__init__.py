"""DataFrame-to-DataFrame operators of the pipeline and its reports."""
