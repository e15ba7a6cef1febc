"""Jobs built from the operators: reports, analytics, maintenance, generators."""
