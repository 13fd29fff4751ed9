"""DataFrame -> DataFrame operators: OMOP Silver, study Gold, data checks and reports."""
