-- Category name translations as staged.
SELECT product_category_name, product_category_name_english
FROM product_category_name_translation_dataset
