"""Load jobs, the warehouse build and the named analyses over the star."""
