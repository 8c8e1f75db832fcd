"""Given names by gender and script, as names of people are recognised by them.

Each is one capitalised word; of double names the parts are listed. Names that
are mostly places or everyday words are left out.
"""

from __future__ import annotations

_LATIN_MALE = """
Aaron Abdul Abdullah Abraham Adam Adnan Adolfo Adrian Adrián Ahmad Ahmed Ahmet Alan Albert Alberto Aldo Alec Alejandro Alessandro
Alex Alexander Alexandre Alexei Alexis Alfonso Alfred Alfredo Ali Allan Allen Alonso Alvaro Álvaro Amir Amit Anders Andre André Andrea
Andreas Andrei Andrés Andres Andrew Andrzej Andy Angelo Anil Anthony Antoine Anton Antonio António Antti Arjun Armando Arnaud Arnold
Arthur Artur Arturo Arun Ashok August Axel Barry Bartosz Bastian Ben Benedikt Benjamin Benoît Bernard Bernd Bernhard Bernie Bill Billy Björn Bob Bobby
Boris Brad Bradley Brandon Brendan Brent Brett Brian Bruce Bruno Bryan Byron Caleb Calvin Cameron Carl Carlo Carlos Carsten Cédric
Cesar César Charles Charlie Chris Christian Christoph Christophe Christopher Clarence Claude Claudio Clemens Clifford Colin Connor Conor Conrad
Corey Cornelius Craig Cristian Curtis Cyril Damian Damien Dan Daniel Daniele Danny Dario Darren Dave David Davide Dennis Derek Detlef
Devin Didier Diego Dieter Dietmar Dietrich Dimitri Dirk Dmitri Dmitry Dominic Dominik Dominique Don Donald Douglas Duncan Dustin Dwight Dylan Earl
Eddie Edgar Edmund Eduardo Edward Edwin Egon Elias Elijah Elliot Elmar Emil Emilio Emmanuel Enrico Enrique Eric Erich Erik Ernest Ernesto Ernst
Erwin Esteban Ethan Étienne Eugene Eugenio Evan Fabian Fabio Fabrice Faisal Federico Felipe Felix Ferdinand Fernando Filip Filippo Florian
Francesco Francis Francisco Franck François Frank Franz Fred Frederic Frédéric Frederick Frederik Fredrik Friedrich Fritz Gabriel
Gareth Gary Gavin Geoffrey Georg George Georges Gerald Gerard Gérard Gerardo Gerhard Gerrit Gilbert Gilles Giorgio Giovanni Giuseppe Glenn Gonzalo
Gordon Graham Greg Gregor Gregory Guido Guilherme Guillaume Guillermo Günter Günther Gustav Gustavo Guy Hamid Hamza Hannes Hans Harald Hardy Harold
Harry Hartmut Harvey Hassan Hector Héctor Heiko Heiner Heinrich Heinz Helmut Hendrik Henri Henrik Henry Herbert Herman Hermann Hiroshi Holger Horst Howard
Hubert Hugh Hugo Hussein Ian Ibrahim Ignacio Igor Imran Ingo Isaac Ismail Ivan Iván Ivo Jack Jackson Jacob Jacques Jaime Jakob Jakub James Jamie Jan
Jannik Jared Jason Javier Jean Jeff Jeffrey Jens Jeremy Jérôme Jerome Jerry Jesse Jesús Jim Jimmy Joachim João Joaquín Jochen Joe Joel Johan
Johann Johannes John Johnny Jon Jonas Jonathan Jörg Jorge José Jose Josef Joseph Joshua Juan Jukka Jules Julian Julien Julio Jürgen Justin
Kai Karl Karsten Kaspar Keith Kelvin Ken Kenji Kenneth Kevin Khalid Kirk Klaus Konrad Konstantin Krzysztof Kurt Kyle Lars Larry Laurent Lawrence Lee
Leif Leo Leon Leonard Leonardo Leonhard Leopold Leroy Leslie Lewis Liam Lloyd Logan Lorenz Lorenzo Louis Luc Luca Lucas Luciano Ludwig Luigi Luis Luiz Lukas
Luke Maciej Magnus Mahmoud Malcolm Manfred Manuel Marc Marcel Marcelo Marcin Marco Marcos Marcus Marek Mario Marius Mark Marko Markus Marshall Martin Marvin
Massimo Mateusz Mathias Mathieu Mats Matt Matteo Matthew Matthias Matthieu Maurice Mauricio Maurizio Max Maxim Maxime Maximilian Mehmet Melvin Michael
Michal Michał Michel Michele Miguel Mikael Mike Mikhail Milan Miles Mirko Mitchell Mohamed Mohammad Mohammed Moritz Morris Moses Muhammad Mustafa Nathan
Nathaniel Neil Nicholas Nick Nico Nicolas Nicolás Niels Nigel Nikolai Nikolaus Nils Noah Noel Norbert Norman Olaf Ole Oliver Olivier Omar Oscar Óscar Oskar Oswald
Otto Owen Pablo Paolo Pascal Patrice Patrick Paul Paulo Pavel Pedro Percy Pete Peter Petr Philip Philipp Philippe Phillip Pierre Pietro Piotr
Rafael Raimund Rainer Raj Rajesh Ralf Ralph Ramón Randall Randy Raphael Rashid Raul Raúl Ravi Ray Raymond Reinhard Reinhold Rémi Rene René Reto Ricardo Riccardo Richard Rick
Robert Roberto Robin Rodney Rodrigo Roger Roland Rolf Roman Ronald Rory Ross Roy Ruben Rubén Rudolf Rudolph Rüdiger Rupert Russell Ryan Salvador Salvatore
Sam Samir Samuel Sandro Sanjay Santiago Satoshi Scott Sean Sebastian Sebastián Sébastien Sergei Sergey Sergio Seth Shane Shaun Shawn Sidney Siegfried Silvio Simon Simone
Spencer Stanley Stefan Stefano Steffen Stephan Stéphane Stephen Steve Steven Stewart Stuart Sven Takashi Tariq Ted Terrence Terry Theo Theodor Theodore Thierry Thomas
Thorsten Tim Timo Timothy Tobias Todd Tom Tomas Tomás Tomasz Tommy Toni Tony Torsten Travis Trevor Tristan Troy Tyler Udo Ulf Ulrich Umberto Uwe
Valentin Victor Vijay Viktor Vincent Vincenzo Vinod Vito Vittorio Vladimir Volker Wade Walter Warren Wayne Werner Wesley Wilfried Wilhelm Will William Willem Willi Willy
Winston Wojciech Wolfgang Xavier Yann Yannick Yusuf Yves Zachary
"""
_LATIN_FEMALE = """
Abigail Ada Adelaide Adele Adriana Agata Agnes Agnieszka Aicha Aisha Alba Alejandra Alessandra Alexandra Alice Alicia Alina Alison Allison Alma Amalia Amanda Amber
Amelia Amélie Amina Amy Ana Anastasia Anette Angela Ángela Angelica Angelika Angelina Anika Anita Anja Anke Ann Anna Anne Annette Annie Annika Antje April
Antonia Anya Ariane Ariel Arlene Ashley Astrid Audrey Aurora Ava Ayesha Barbara Beate Beatrice Beatrix Beatriz Becky Belinda Bernadette Bernice Bertha Bettina Betty Beverly
Bianca Birgit Blanca Bonnie Brenda Briana Bridget Brigitte Britta Brittany Camila Camilla Camille Candice Carina Carla Carmen Carol Carole Carolin Carolina
Caroline Carolyn Carrie Cassandra Caterina Catherine Cathy Cecilia Cécile Céline Charlotte Chantal Cheryl Chiara Chloe Chloé Christa Christel Christiane Christina
Christine Cindy Claire Clara Clarissa Claudia Colleen Connie Constance Cora Corinna Corinne Cornelia Courtney Cristina Crystal Cynthia Dagmar Daisy Dana Daniela
Danielle Daphne Deborah Debra Delia Delphine Denise Diana Diane Dolores Donna Dora Doris Dorothea Dorothy Edith Eileen Elaine Eleanor Elena Eleonora Elfriede Elisa Elisabeth Elise
Eliza Elizabeth Elke Ella Ellen Élodie Eloise Elsa Elvira Emilia Emilie Émilie Emily Emma Erica Erika Erin Esmeralda Esperanza Estelle Esther Eugenia Eva Evelyn Fabiola
Farah Fatima Fátima Federica Felicia Felicitas Fernanda Fiona Flora Frances Francesca Francisca Franziska Françoise Frieda Gabriela Gabriele Gabriella Gabrielle Gail Geneviève
Geraldine Gerda Gertrud Gertrude Gianna Gillian Gina Giovanna Gisela Giulia Gladys Gloria Grace Graciela Greta Gretchen Gudrun Guadalupe Hannah Hanna Hannelore Harriet Hazel Heather
Hedwig Heidi Heike Helen Helena Helene Hélène Helga Henriette Hilary Hilda Hildegard Ida Ilona Ilse Imke Ines Inés Inga Inge Ingeborg Ingrid Irene Irina Iris Irma Irmgard Isabel
Isabela Isabella Isabelle Ivana Ivonne Jacqueline Jana Jane Janet Janice Janine Jasmin Jasmine Jeanette Jeanne Jenna Jennifer Jenny Jessica Jill Joan Joana Joanna Joanne Jocelyn Johanna
Josefina Josephine Joyce Juana Judith Judy Julia Juliana Juliane Julie Juliette June Justine Jutta Karen Karin Karina Karla Karolina Katarina Katarzyna Kate Katharina
Katherine Kathleen Kathrin Kathryn Kathy Katie Katja Katrin Kayla Kelly Kerstin Kimberly Kirsten Kristen Kristin Kristina Kristine Larissa Laura Lauren Laurie Layla Lea Leah Leila Lena Leonie
Leonor Leticia Lidia Lilian Lillian Lilly Lily Linda Lindsay Lindsey Lisa Liselotte Lois Loretta Lori Lorraine Louisa Louise Lucia Lucía Lucie Lucille Lucy Luisa Lydia Lynn Mabel Madeleine Madeline
Madison Magdalena Magda Maja Małgorzata Manuela Mara Marcela Marcia Mareike Margaret Margarita Margarete Margot Marguerite Maria María Mariam Mariana Marianne Marie Marilyn Marina Marion
Marisa Marisol Marjorie Marlene Marta Martha Martina Mary Maryam Mathilde Maureen May Mechthild Megan Melanie Melinda Melissa Mercedes Meredith Mia Michaela Michelle Milena
Mildred Miranda Miriam Molly Monica Mónica Monika Monique Muriel Myriam Nadia Nadine Nadja Nancy Naomi Natalia Natalie Natasha Nathalie Nicole Nina Noémie Nora Norma Odette Olga Olivia Ophelia
Paloma Pamela Patricia Patrizia Paula Paulina Pauline Peggy Penelope Petra Phyllis Pilar Priscilla Priya Rachel Ramona Raquel Rebecca Regina Renata Renate Renée Rhonda Rita Roberta Rocío Rosa Rosalie Rosalind
Rosanna Rosario Rose Rosemarie Rosemary Roswitha Roxanne Ruth Sabine Sabrina Sally Samantha Samira Sandra Sandrine Sara Sarah Saskia Selma Serena Shannon Sharon Sheila Shirley Sibylle Sigrid
Silke Silvia Sofia Sofía Solange Sonia Sonja Sophia Sophie Stacey Stefanie Stella Stephanie Stéphanie Sue Susan Susana Susanna Susanne Suzanne Svenja Svetlana Sylvia Sylvie Tabea Tamara Tania Tanja Tanya
Tara Tatiana Teresa Thea Theresa Thérèse Tiffany Tina Tracy Trudy Ulrike Ursula Ute Valentina Valeria Valerie Valérie Vanessa Vera Verena Veronica Verónica Veronika Véronique Victoria Viktoria
Viola Violeta Virginie Viviana Vivian Vivienne Waltraud Wanda Wendy Wilhelmina Wiebke Winifred Yasmin Yolanda Yuki Yvette Yvonne Zainab Zoe Zoé
"""
_CYRILLIC_MALE = """
Александр Алексей Анатолий Андрей Антон Аркадий Артём Артем Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий
Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Матвей Михаил Никита Николай Олег Павел Пётр Петр Роман
Семён Сергей Станислав Степан Тарас Тимофей Фёдор Эдуард Юрий Яков Ярослав
"""
_CYRILLIC_FEMALE = """
Алина Алла Анастасия Ангелина Анна Валентина Валерия Варвара Вероника Виктория Галина Дарья Ева Евгения Екатерина Елена Елизавета Жанна Зинаида Инна Ирина Кристина
Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Ольга Полина Светлана София Софья Тамара Татьяна Ульяна Юлия Яна
"""

#: A name is replaced by another of its row.
GIVEN_NAMES = tuple(tuple(dict.fromkeys(row.split())) for row in (_LATIN_MALE, _LATIN_FEMALE, _CYRILLIC_MALE, _CYRILLIC_FEMALE))
#: Names of months too: not meant as names where the words of a date go before them.
MONTHS = ("April", "August", "June", "May")
#: Everyday words too: not taken for names in capital letters, as headings and legal texts have them.
EVERYDAY = (
    *MONTHS,
    *"Alba Alma Amber Bill Clara Crystal Daisy Dan Don Earl Flora Frank Gloria Grace Guy Hazel Iris Jack Lee Lily Marina Mark Max".split(),
    *"Mercedes Miles Norma Pilar Ray Regina Rick Rosa Rosario Rose Sue Vera Viola Will".split(),
)
