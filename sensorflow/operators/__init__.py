"""DataFrame-to-DataFrame operators over keyed sensor readings and text lines."""
