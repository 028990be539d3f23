"""DataFrame -> DataFrame steps of each stage; lazy, no I/O."""
