"""Jobs built from the operators: dataset specs, layered loads, reports."""
