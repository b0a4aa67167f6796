"""Extract the main text of web pages by scoring the DOM tree."""
