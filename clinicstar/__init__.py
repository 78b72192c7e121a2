"""clinicstar: a Spark-native clinic appointment warehouse.

Source extracts of an outpatient scheduling system (clinics, providers,
appointment types, patients, appointments) are validated, loaded into raw and
staging layers, modelled as a star schema and summarised into the attendance
measures an operations dashboard shows: no-show, cancellation and completion
rates, waiting times, weekly trends, provider comparisons and weekday-by-hour
hotspots.

Everything is written as DataFrame functions over Spark's built-in
expressions, so Catalyst prunes, pushes down and plans the work and the same
code runs on a laptop or a large cluster.
"""

DEFAULT_AS_OF = "2026-02-24"
