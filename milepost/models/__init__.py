"""Machine learning models. Fitting runs Spark jobs eagerly; only coefficients are collected."""
