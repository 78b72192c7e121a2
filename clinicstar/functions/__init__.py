"""Column expressions shared by the operators: status rules, calendar parts,
buckets, exact rounding and display labels.  Each returns a native Spark
``Column`` so the work stays inside whole-stage code generation."""
