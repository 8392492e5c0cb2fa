"""phasekit: effective-dated workforce and compensation reporting on Spark.

Splits each employee's compensation year into phases of constant unit, FTE,
contract, department, salary, tier and bonus target across a whole
population, and builds the profile, formula and custom-field catalogue
reports alongside. Everything is lazy DataFrame code planned by Catalyst.
"""

__version__ = "0.1.0"
