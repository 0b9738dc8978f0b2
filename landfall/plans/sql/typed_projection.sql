SELECT * FROM typed_text_rows
