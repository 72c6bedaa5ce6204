"""DataFrame -> DataFrame steps of the usage-forecast job."""
