"""Generic DataFrame -> DataFrame operators that know nothing about tennis."""
